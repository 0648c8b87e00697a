import numpy as np

from centwise.llm import hard_negatives
from centwise.llm.hard_negatives import MultiIndex, mine_hard_negatives

DDL = "vec_id bigint, embedding array<double>, label int"


def brute(rows):
    rows = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    out = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, of) for i, v, of in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)}
    return out


def clustered(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 7))
    home = np.where(rng.random(n) < 0.4, 0, rng.integers(0, 6, n))  # one cluster holds almost half
    vectors = np.round(centres[home] + rng.normal(size=(n, 7)) / 4, 1)  # rounding makes ties
    return [(int(i), vectors[i].tolist(), int(rng.integers(0, 3))) for i in range(n)]


def test_equal_to_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rows = clustered(1, 400)
    odd = [(10_000, None, 1), (10_010, [1.0, None] + [0.0] * 5, 1), (10_020, [float("nan")] * 7, 1), (10_030, [1.0], 1), (10_040, [0.5] * 7, None)]
    table = spark.createDataFrame(rows + rows[:40] + odd, DDL)
    found = mine_hard_negatives(table, table.where("vec_id % 10 = 0"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows)
    assert mine_hard_negatives(table.limit(0), table).count() == 0
    assert mine_hard_negatives(table.where("label = 1"), table).count() == 0


def test_cells_are_visited_by_falling_bounds_and_only_as_far_as_needed():
    vectors = np.floor(256 * np.array([v for _, v, _ in clustered(2, 2000)]))
    index = MultiIndex(vectors, 8)
    placed = index.place(vectors)
    cells = placed.assign(n=1).groupby(["a", "b"], as_index=False).agg({"a_far": "max", "b_far": "max", "n": "sum"})
    index.fill(cells.to_dict("records"))
    anchor, home = vectors[0], (placed["a"] * 8 + placed["b"]).to_numpy()
    scores = vectors @ anchor
    visits = list(index.visits(anchor))
    assert sorted(cell for cell, _, _ in visits) == sorted(set(home))
    assert [most for _, most, _ in visits] == sorted((most for _, most, _ in visits), reverse=True)
    for cell, most, least in visits:
        assert least <= scores[home == cell].min() and scores[home == cell].max() <= most
    tenth = np.sort(scores)[-10]
    needed = index.cells(anchor, np.array([tenth]), np.array([scores.max()]), None)
    assert set(home[scores >= tenth]) <= set(needed)
    assert index.rows.ravel()[needed].sum() < len(vectors) * 0.8
