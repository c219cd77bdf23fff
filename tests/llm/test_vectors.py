"""Near-duplicate vectors against all pairwise cosines."""

import numpy as np
import pytest

from retailspark.llm import vectors as V


def _brute_force(rows, min_cosine=0.98):
    def usable(v, label):
        return label is not None and bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i in range(len(rows))}
    for i, (_, v, l) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows[:i]):
            if usable(v, l) and usable(w, m) and l == m and len(v) == len(w):
                x, y = np.array(v, float), np.array(w, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= min_cosine:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i, (vec, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for k in links[todo.pop()] - seen:
                seen.add(k)
                todo.append(k)
        least = min(rows[k][0] for k in seen)
        out.append((vec, len(links[i]), least, vec == least))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    out = []
    for _ in range(30):
        centre = rng.normal(size=8)
        noise = rng.choice([0.02, 0.06, 0.12])
        out += [(centre + noise * np.linalg.norm(centre) * rng.normal(size=8) / 2, int(rng.integers(3))) for _ in range(12)]
    out += [(out[5][0], 1)] * 9
    values = [([float(np.float32(x)) for x in v], label) for v, label in out]
    nan = float("nan")
    values += [(None, 1), ([], 1), ([0.0] * 8, 1), ([nan] * 8, 1), ([None] + [1.0] * 7, 1), (values[0][0], None), ([float("inf")] * 8, 1)]
    values += [([1.0, 2.0], 1), ([2.0, 4.0], 1), ([1e-30] * 8, 2), ([1e30] * 8, 2)]
    order = rng.permutation(len(values))
    return [(int(10 + i), *values[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("sizes", [(1000, 1024), (20, 7)])
def test_matches_brute_force(spark, rows, monkeypatch, sizes):
    monkeypatch.setattr(V, "CELL_NODES", sizes[0])
    monkeypatch.setattr(V, "BLOCK_NODES", sizes[1])
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    assert sorted(map(tuple, V.near_duplicate_vectors(table).collect())) == _brute_force(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert V.near_duplicate_vectors(table).collect() == []
