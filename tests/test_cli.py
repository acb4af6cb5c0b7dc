"""Tests for the CLI, from source files to a replica. All source files are synthetic."""

import json
import logging

import pytest
from tests.support import rows
from vitalake.cli import main

HEADER = "Depocu,Añoocu,Mesocu,Edadif,Caudef\n"


@pytest.fixture
def run(lake):
    """Yield a function that runs a CLI command against the lake and returns its exit code."""
    yield lambda *args: main(
        ["--lake", lake.root, "--name", lake.name, *map(str, args)]
    )
    logging.getLogger("vitalake").setLevel(logging.NOTSET)


def test_rebuild_rejects_unknown_layer(run):
    with pytest.raises(SystemExit):
        run("rebuild", "--start-at", "nowhere")
