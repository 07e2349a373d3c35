"""Test that a Python worker releases a task's memory when the task finishes."""

import os
import subprocess
import sys
from pathlib import Path

WORKER_SCRIPT = """
from pathlib import Path
from wardlab.llm.blocks import releasing

def resident_pages():
    return int(Path("/proc/self/statm").read_text().split()[1])

def task(_):
    pieces = [b"x" * 50_000 for _ in range(2000)]
    print(resident_pages())
    yield pieces[-1]

kept = list(releasing(task)(iter([])))
print(resident_pages())
"""


def test_finished_task_releases_memory():
    output = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    rss_during, rss_after = (
        int(pages) * os.sysconf("SC_PAGE_SIZE") for pages in output.split()
    )
    assert rss_during - rss_after > 80_000_000
