import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stampwatch.llm import queries, tokenizing
from stampwatch.llm.corpus import TOKENIZER_FILE
from stampwatch.llm.packing import (
    assemble_sequences,
    make_attention_cost_fn,
    pack_balanced,
    pack_documents,
)
from stampwatch.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "the",
]
FRAGMENTS += [
    "é",
    "漢",
    "𝄞",
    "1",
    "!",
    ".",
    ",",
    "\n",
    "ll",
    "<",
    "<|endoftext|>",
    "\0",
]


def encode_without_special_tokens(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    rng = Random(0)
    encoder = Encoder(resolve_tokenizer_path(name).read_text())
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    for batch in (texts[:3000], texts, ["", ""]):
        actual = encoder.encode(batch)
        assert [
            actual[n].tolist() for n in range(len(batch))
        ] == encode_without_special_tokens(batch, name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=30))
def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity(lengths):
    capacity = 16
    cost_fn = make_attention_cost_fn(2)
    remaining = list(lengths)
    free_slots = [capacity] * -(-sum(lengths) // capacity)
    sequence_costs = [0.0] * len(free_slots)
    for piece in pack_balanced(lengths, capacity, cost_fn):
        assert (
            remaining[piece.document]
            == max(remaining)
            == lengths[piece.document] - piece.start
        )
        assert piece.length == min(max(remaining), max(free_slots))
        candidates = [
            (sequence_costs[n], n)
            for n, free in enumerate(free_slots)
            if free >= piece.length
        ]
        assert (piece.sequence, piece.offset) == (
            min(candidates)[1],
            capacity - free_slots[piece.sequence],
        )
        remaining[piece.document] -= piece.length
        free_slots[piece.sequence] -= piece.length
        sequence_costs[piece.sequence] += cost_fn(piece.length)
    assert not any(remaining)


def test_packs_each_token_exactly_once_with_minimal_padding(sample):
    table = sample.sql("SELECT doc_id, text FROM documents").to_pydict()
    ids_by_doc = dict(
        zip(table["doc_id"], encode_without_special_tokens(table["text"]), strict=True)
    )
    pieces = sample.run(queries.packed_pieces).to_pylist()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = np.array([*ids_by_doc[piece["doc_id"]], 0], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            tokens_per_doc[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        tokens_per_doc[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == tokens_per_sequence[piece["sequence_id"]]
        tokens_per_sequence[piece["sequence_id"]] += piece["length"]
    assert tokens_per_doc == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(tokens_per_sequence.values()) == 1024
        and np.mean(list(tokens_per_sequence.values())) > 0.995 * 1024
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(spark, [generate_text(n % 20, n) for n in range(60)])
    baseline_df, repartitioned_df = (
        pack_documents(df, resolve_tokenizer_path(TOKENIZER_FILE), 64, pool_bytes=4000)
        for df in (docs, docs.repartition(3))
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(repartitioned_df)


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(odd_docs, no_docs):
    pieces = pack_documents(
        odd_docs, resolve_tokenizer_path(TOKENIZER_FILE), 128, end_id=7
    )
    assembled = assemble_sequences(pieces, 128, pad_id=2**32 - 1).toArrow()
    sequences = [
        np.frombuffer(ids, "<i4").tolist() for ids in assembled["input_ids"].to_pylist()
    ]
    expected = [
        i
        for ids in encode_without_special_tokens(row[1] for row in EDGE_CASE_ROWS)
        for i in (*ids, 7)
    ]
    assert {len(ids) for ids in sequences} == {128}
    assert sorted(i for ids in sequences for i in ids if i >= 0) == sorted(expected)
    assert (
        pack_documents(no_docs, resolve_tokenizer_path(TOKENIZER_FILE)).collect() == []
    )
