"""Text-input jobs and the command line, on small files written by the test."""

from __future__ import annotations

import os

import pytest

from conftest import lines_frame
from tessera.__main__ import main
from tessera.sources.coordinates import read_centroid_lines, read_matrix_lines, read_point_lines


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def _read_parts(folder):
    return sorted(ln for p in os.listdir(folder) if p.startswith("part-")
                  for ln in open(os.path.join(folder, p)).read().splitlines())


def test_coordinate_readers(spark):
    m = read_matrix_lines(lines_frame(spark, ["0,0,5", " 1 , 2 , -3.5", "2,1,1e2,extra"])).collect()
    assert [(r["i"], r["j"], r["value"]) for r in m] == [(0, 0, 5.0), (1, 2, -3.5), (2, 1, 100.0)]
    with pytest.raises(Exception):
        read_matrix_lines(lines_frame(spark, ["0,0,5", "0,x,1"])).collect()
    assert read_matrix_lines(lines_frame(spark, ["0,x,1"]), on_bad="null").first()["j"] is None
    pts = read_point_lines(lines_frame(spark, ["1.5,2", "3,4"])).select("x", "y").collect()
    assert [(r["x"], r["y"]) for r in pts] == [(1.5, 2.0), (3.0, 4.0)]
    assert read_centroid_lines(lines_frame(spark, ["9,9", "0,0"])) == [(0, 9.0, 9.0), (1, 0.0, 0.0)]


def test_command_line_jobs(spark, scratch):
    edges = _write(f"{scratch}/edges", "g.txt", ["1,2", "1,2", "1,1", "2,3"])
    assert main(["degree-distribution", edges, f"{scratch}/deg"]) == 0
    assert _read_parts(f"{scratch}/deg/histogram") == ["1,1", "3,1"]
    m = _write(f"{scratch}/m", "m.txt", ["0,0,1", "0,0,2", "1,5,1"])
    n = _write(f"{scratch}/n", "n.txt", ["0,0,4"])
    assert main(["multiply", m, n, f"{scratch}/tmp", f"{scratch}/prod"]) == 0
    assert _read_parts(f"{scratch}/prod") == ["0 0\t12.0"]
    adj = _write(f"{scratch}/adj", "a.txt", ["1,2", "3,4", "5", "6"])
    assert main(["partition-bfs", adj, f"{scratch}/state", f"{scratch}/sizes"]) == 0
    # All four listed vertices are among the first 10, so each is a seed.
    assert _read_parts(f"{scratch}/sizes") == ["1\t2", "3\t2", "5\t1", "6\t1"]
    pts = _write(f"{scratch}/pts", "p.txt", ["1,0"])
    cents = _write(f"{scratch}/cents", "c.txt", ["0,0", "2,0"])
    assert main(["kmeans", pts, cents, f"{scratch}/km"]) == 0
    assert _read_parts(f"{scratch}/km") == ["(1.0,0.0)"]
