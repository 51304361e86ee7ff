"""Log files that grow between triggers: every finished line arrives once, wherever files are cut."""

import io
import os
import random
import re

import pytest

from sluice.sources import log_files
from sluice.streaming import jobs


def brute_lines(data: bytes):
    """Positions and texts of the finished lines."""
    return [(m.start(), m[1].decode("utf-8", "replace")) for m in re.finditer(rb"([^\r\n]*)(?:\r\n|\r|\n)", data)]


@pytest.mark.parametrize("seed", range(60))
def test_parts_and_blocks_give_each_line_once(seed):
    rng = random.Random(seed)
    data = "".join(rng.choice(["a", "é", "\n", "\r", "\r\n", "long words 字"]) for _ in range(rng.randint(1, 60))).encode() + b"\n"
    cuts = sorted({0, len(data), *(rng.randint(0, len(data)) for _ in range(4))})
    got = [(p, t) for a, b in zip(cuts, cuts[1:]) for ps, ts in log_files.lines_from(io.BytesIO(data), a, b, len(data), block=rng.randint(1, 9))
           for p, t in zip(ps, ts)]
    assert got == brute_lines(data)


def test_growing_files_across_a_restart(spark, scratch_dir):
    logs, rng = f"{scratch_dir}/logs", random.Random(1)
    os.makedirs(logs)
    whole = {f"{n}.log": "".join(rng.choice(["ä b", "\r\n", "\n", "", "字", "\r"]) for _ in range(300)).encode() + b"\nno end yet" for n in "abc"}

    def start():
        return jobs.run_append(log_files.stream_log_files(spark, logs), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                               trigger={"processingTime": "0 seconds"})

    query = start()
    for step in range(1, 7):
        for name, data in whole.items():
            if name != "c.log" or step > 3:  # one file appears later
                with open(f"{logs}/{name}", "ab") as f:
                    f.write(data[f.tell():len(data) * step // 6])
        query.processAllAvailable()
        if step == 3:
            query.stop()
            query = start()
    query.stop()
    got = sorted((r.file, r.position, r.line) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    assert got == sorted((name, p, t) for name, data in whole.items() for p, t in brute_lines(data))
