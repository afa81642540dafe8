import random
import re
from collections import Counter

from skyledger.llm.quality import (
    RULES,
    Rule,
    apply_rules,
    rank_by_rejections_per_cost,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    reference_words,
    generate_text,
)

REPORT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        " ",
    ]
    texts = [None, "", "a a a a", "ab c d a bc d", generate_text(0, 30_000) * 2]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(500)]
    report_df = apply_rules(
        make_documents(spark, enumerate(texts)), RULES, REPORT_COLUMNS
    )
    assert_native_plan(report_df)
    assert report_df.orderBy("doc_id").select(*REPORT_COLUMNS).collect() == list(
        map(plain_measures, texts)
    )


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    # Synthetic, deliberately corrupted text, keyed by the rule expected to reject it.
    texts_by_rule = {
        "too_short": generate_text(1, 49),
        "repetitive": " ".join([generate_text(2, 40)] * 2),
        "repeated_lines": generate_text(3, 80)
        + "\nmenu\nhome\nmenu\nmenu\nhome\nhome\nhome",
        "odd_word_length": " ".join(word * 4 for word in generate_text(4, 60).split()),
        "many_symbols": generate_text(5, 60).replace(" ", "# "),
        "few_letters": " ".join(
            f"{word} {i}" for i, word in enumerate(generate_text(6, 40).split())
        ),
        "shouting": generate_text(7, 60).upper(),
        None: generate_text(8, 50),
    }
    docs = make_documents(spark, enumerate(texts_by_rule.values()))
    for rules in (RULES, RULES[::-1]):
        result = apply_rules(docs, rules).orderBy("doc_id").collect()
        assert [(row.rejected_by, row.kept) for row in result] == [
            (name, name is None) for name in texts_by_rule
        ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, costly, shadowed, idle = (
        Rule(name, "n_words") for name in ("cheap", "costly", "shadowed", "idle")
    )
    costs = {idle: 0.5, shadowed: 2.0, costly: 10.0, cheap: 1.0}
    rejections = [({cheap, shadowed}, 10), ({costly}, 30), (set(), 60)]
    assert rank_by_rejections_per_cost(costs, rejections) == [
        cheap,
        costly,
        idle,
        shadowed,
    ]


def test_sampling_orders_most_selective_rule_first(spark):
    docs = make_documents(
        spark,
        [
            (i, generate_text(i, 60).upper() if i % 2 else generate_text(i, 60))
            for i in range(60)
        ],
    )
    ordered_rules = order_rules(docs, sample_rows=30)
    assert ordered_rules[0].name == "shouting" and set(ordered_rules) == set(RULES)


def test_filtering_keeps_clean_rows_unchanged(spark):
    clean_rows = [
        (None, generate_text(1, 70), None),
        (1, generate_text(2, 70), "web"),
        (1, generate_text(2, 70), "web"),
    ]
    docs = make_documents(spark, [*clean_rows, (2, None), (3, "")])
    assert Counter(filter_by_quality(docs, RULES[:2]).collect()) == Counter(
        make_documents(spark, clean_rows).collect()
    )
