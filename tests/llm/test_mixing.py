from collections import Counter

import pytest

from skyledger.llm.mixing import (
    assign_positions,
    build_training_mix,
    build_ramped_schedule,
)
from tests.llm.corpus import assert_native_plan, make_documents, reference_words

SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_source_targets_are_capped_redistributed_and_met(spark):
    doc_counts = {"B": 2, "a": 150, "é": 60, "￿": 6, "😀": 80, None: 40}
    rows = [
        (i, "word " * (1 + i % 9), source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    rows += [
        (None, "no id", "a"),
        (900, None, "a"),
        (901, " \n", "é"),
        rows[5],
        (902, "long " * 300, "a"),
    ]
    docs = make_documents(spark, rows)
    positioned = assign_positions(docs, build_ramped_schedule(docs, (5, 2, 1)))
    assert_native_plan(positioned)
    assert (
        positioned.columns
        == [name for name in docs.columns if name != "Size"] + positioned.columns[-4:]
    )

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(reference_words(text))
    share = (sizes.total() - 3 * sizes["B"] - 3 * sizes["￿"]) / 6
    targets = {
        "B": 3 * sizes["B"],
        "a": 2 * share,
        "é": share,
        "￿": 3 * sizes["￿"],
        "😀": 2 * share,
        None: share,
    }
    result = positioned.collect()
    assert len(result) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.size * len(row.positions) for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {len(row.positions) for row in source_rows if row.size}
        assert max(repeat_counts) <= 3 and max(repeat_counts) - min(repeat_counts) <= 1
    assert all(row.positions == [] for row in result if row.size == 0)


def test_source_sampling_rate_follows_schedule(spark):
    docs = make_documents(
        spark,
        [
            (i, "one two", ["rising", "falling", "late", "absent"][i % 4])
            for i in range(1600)
        ],
    )
    weights = [
        ("rising", [0.0, 2.0]),
        ("falling", [2.0, -1.0]),
        ("late", [None, float("nan"), 4.0]),
    ]
    schedule = spark.createDataFrame(weights, SCHEDULE_SCHEMA)
    mix = build_training_mix(assign_positions(docs, schedule, budget=3000)).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    cdf_by_source = {
        "rising": lambda t: t * t,
        "falling": lambda t: 2 * t - t * t,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    assert Counter(row.source for row in mix) == dict.fromkeys(cdf_by_source, 500)
    for source, cdf in cdf_by_source.items():
        cdf_values = [cdf(row.position) for row in mix if row.source == source]
        assert cdf_values == pytest.approx([(rank + 0.5) / 500 for rank in range(500)])
    assert min(row.position for row in mix if row.source == "late") > 0.5
    assert (
        build_training_mix(
            assign_positions(docs.repartition(7), schedule, budget=3000)
        ).collect()
        == mix
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = make_documents(spark, rows)
    assert (
        build_training_mix(
            assign_positions(docs, build_ramped_schedule(docs, (1,)))
        ).collect()
        == []
    )
