"""Staging layer: cast, validate and conform raw tables to the shared vocabulary.

Invalid values are set to null and their rows are kept, unless a job documents otherwise.
"""
