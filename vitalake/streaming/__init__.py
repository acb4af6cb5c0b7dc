"""Streaming jobs that process registry files as they arrive in a landing directory.

Deaths can be registered years late, so neither job uses a watermark and late data is never dropped.
Checkpoints are stored in the lake, so a restarted job resumes where it left off.
"""
