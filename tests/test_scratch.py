"""Tests that scratch data is deleted on application exit and unrelated files are preserved."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

APPLICATION = """
import sys

from desklens.session import get_session
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse

settings = {
    "spark.checkpoint.dir": sys.argv[1],
    "spark.sql.warehouse.dir": sys.argv[2],
    "spark.ui.enabled": "false",
}
spark = get_session("scratch", "local[1]", settings)
rows = materialize(spark.range(3))
table = Warehouse.scratch(spark).table("live", "numbers")
table.replace(rows)
print(*rows.inputFiles(), *table.read().inputFiles())
"""


def test_application_removes_only_its_own_scratch_dirs_on_exit(tmp_path):
    shared_dir = tmp_path / "shared"
    shared_dir.mkdir()
    other_job_file = shared_dir / "of_another_job"
    other_job_file.write_text("stays")
    # The JVM inherits stdout and stderr, so reading them to EOF also waits for JVM shutdown.
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION, shared_dir, tmp_path / "catalog"],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=300,
    )
    assert result.stdout.count(str(shared_dir)) == 2
    assert [path for path in shared_dir.rglob("*") if path.is_file()] == [
        other_job_file
    ]
