import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from skyledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    default_tokenizer_file,
    pack_chunks,
)
from skyledger.llm.tokenizing import Encoder
from tests.llm.corpus import make_documents, generate_text
from tests.support.tables import make_dataframe


def optimal_bin_count(lengths, capacity):
    @cache
    def find_min_bins(remaining, loads):
        if not remaining:
            return len(loads)
        states = {
            loads[:i] + loads[i + 1 :] + (load + remaining[0],)
            for i, load in enumerate((*loads, 0))
        }
        return min(
            find_min_bins(remaining[1:], tuple(sorted(state)))
            for state in states
            if state[-1] <= capacity
        )

    return find_min_bins(tuple(sorted(lengths, reverse=True)), ())


def expand_patterns(patterns):
    return [pattern.lengths for pattern in patterns for _ in range(pattern.count)]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, chunks_per_bin = random.Random(8), set()
    for _ in range(1500):
        lengths = [
            rng.randint(rng.choice([1, 6]), 19) for _ in range(rng.randint(1, 9))
        ]
        fixed_patterns, remaining = reduce_by_dominance(Counter(lengths), 30)
        bins = expand_patterns(fixed_patterns)
        assert Counter(
            length for contents in bins for length in contents
        ) + remaining == Counter(lengths)
        assert all(sum(contents) <= 30 for contents in bins)
        assert len(bins) + optimal_bin_count(
            remaining.elements(), 30
        ) == optimal_bin_count(lengths, 30)
        chunks_per_bin |= set(map(len, bins))
    assert chunks_per_bin == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(9)
    for _ in range(200):
        lengths, loads = [rng.randint(1, 25) for _ in range(rng.randrange(120))], []
        for length in sorted(lengths, reverse=True):
            best_load = max(load for load in [*loads, 0] if load + length <= 40)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + length)
        assert sorted(
            map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 40)))
        ) == sorted(loads)


def test_bin_plan_stays_small_for_billions_of_chunks():
    rng = random.Random(10)
    histogram = {length: rng.randrange(10**10 // length) for length in range(1, 1025)}
    patterns = plan_bins(histogram, 1024)
    assert len(patterns) <= 5 * 1024
    assert sum(p.count for p in patterns) * 1024 <= 1.001 * sum(
        length * n for length, n in histogram.items()
    )


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(file_name):
    rng = random.Random(11)
    tokenizer_file = default_tokenizer_file().with_name(file_name)
    fragments = ["it's", "'LL", " ", "  ", "\n", "\r\n", "\xa0", "　", "\x1c", "\x00"]
    fragments += [
        "<|endoftext|>",
        "\x85",
        "\u2028",
        "世界",
        "😀",
        "é",
        "12",
        "½",
        "...",
        "the",
    ]
    texts = [
        None,
        "",
        "a <|endoftext|> b",
        "x" * 30_000,
        " " * 30_000,
        generate_text(1, 3000),
    ]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x20000, 7)
        if not 0xD800 <= code < 0xE000
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist()
        for ids in Encoder(tokenizer_file.read_text()).encode(pa.array(texts))
    ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(i, generate_text(i, i % 40)) for i in range(200)] + [
        (200, None),
        (None, "no id"),
        (201, generate_text(0, 5000)),
    ]
    rows += [rows[7], (202, " the" * 63), (203, " the" * 64)]
    packed = pack_chunks(
        chunk_documents(make_documents(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed.collect()
    )
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        bounds = sorted({0, *range(len(ids), 0, -64)})
        expected.update(
            (doc_id, i, start, ids[start:end])
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )
    assert actual == expected
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 64 and len(lengths) * 64 <= 1.02 * sum(lengths)


def test_raises_on_oversized_or_null_length_chunks(spark):
    chunks = make_dataframe(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, 9), (2, 0, None), (3, 0, 8)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks, capacity=8)
