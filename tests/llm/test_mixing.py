import itertools

from greenledger.llm.mixing import fit_counts, mix, source_targets


def level_by_hand(sizes: list[int], weights=(3, 1, 2), share=1.5) -> list[float]:
    left, free, target = share * sum(sizes), set(range(len(sizes))), {}
    while free:
        total = sum(weights[i % 3] for i in free)
        over = {i for i in free if left * weights[i % 3] / total > 2 * sizes[i]}
        if not over:
            return [target.get(i, left * weights[i % 3] / total) for i in range(len(sizes))]
        target |= {i: 2.0 * sizes[i] for i in over}
        left -= sum(target[i] for i in over)
        free -= over
    return [target[i] for i in range(len(sizes))]


def test_targets(spark):
    for sizes in ([10], [0, 0], [5, 500, 1], [100, 90, 80, 70, 1000, 3, 0], [7] * 9):
        names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
        found = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).collect()
        found = {r["source"]: r["target"] for r in found}
        for name, target in zip(names, level_by_hand(sizes)):
            assert abs(found[name] - target) < 1e-6


def test_counts_fit_as_nearly_as_possible():
    for sizes, counts in (([3, 5, 9], [2, 1, 2]), ([0, 4, 6], [3, 2, 2]), ([7], [5]), ([1, 1000], [3, 2])):
        sums = {sum(s * n for s, n in zip(sizes, pick)) for pick in itertools.product(*(range(c + 1) for c in counts))}
        for budget in range(sum(s * c for s, c in zip(sizes, counts)) + 2):
            taken = fit_counts(sizes, counts, budget)
            assert all(0 <= t <= c for t, c in zip(taken, counts))
            total = sum(s * t for s, t in zip(sizes, taken))
            assert total <= budget and budget - total <= max(sizes)
            assert len(sizes) > 1 or total == max(s for s in sums if s <= budget)


def test_mix_keeps_its_bounds_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", None, ""][i % 4], 1) for i in range(800)] + [(9000, None, "a", 1), (9001, "x y z", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix(docs).toPandas().set_index("doc_id").sort_index()
    assert len(found) == len(rows) and found.loc[9000, "size"] == 0 and found.loc[9001, "size"] == 2
    assert (found["taken"] <= 2 * found["size"]).all()
    for (_, target), part in found.groupby(["source_size", "target"]):
        assert abs(part["taken"].sum() - target) <= 37
    again = mix(docs.repartition(7)).toPandas().set_index("doc_id").sort_index()
    assert again["taken"].equals(found["taken"])
    assert mix(docs.limit(0)).count() == 0
