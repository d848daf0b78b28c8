"""Task failures during writes: retried tasks leave no duplicate or missing rows."""

import os
import subprocess
import sys


def test_writes_survive_failed_task_attempts(data_root, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "tests.failing_tasks", f"{data_root}/sf0.01", os.path.join(scratch, "wh")],
        cwd=repo, capture_output=True, text=True, timeout=900)
    assert result.returncode == 0, result.stderr[-3000:]
    assert result.stdout.strip().splitlines()[-1].startswith("ok")
