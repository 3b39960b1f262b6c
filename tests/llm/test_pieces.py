import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from rampline.llm.pieces import (
    decode_ids,
    encode_texts,
    list_segmentations,
    load_vocabulary,
)
from rampline.llm.queries import get_default_piece_model_path
from tests.llm.support import row_multiset, documents, edge_case_rows, prose, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(get_default_piece_model_path()))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_default_piece_model_path())


def group_by_document(encoded_df) -> dict[int, list]:
    paths_by_doc = {}
    for row in list_segmentations(encoded_df).orderBy("rank").collect():
        paths_by_doc.setdefault(row.doc_id, []).append(row)
    return paths_by_doc


def all_segmentations(processor, text: str) -> list[list[int]]:
    return [
        [piece_id, *suffix_ids]
        for length in range(1, len(text) + 1)
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id()
        for suffix_ids in (
            all_segmentations(processor, text[length:]) if text[length:] else [[]]
        )
    ]


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_n_best_segmentations_match_brute_force(spark, library, vocabulary, n_best):
    def score(ids: list[int]) -> float:
        return vocabulary.scores[ids].sum()

    rng = random.Random(2)
    words = ["a", "to", "in", "the", "on,", "é", "7", " ", "ing"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(40)] + [
        "aaaaaaaaa"
    ]
    texts += [prose(n, 1) for n in range(120)]
    paths_by_doc = group_by_document(
        encode_texts(documents(spark, enumerate(texts)), vocabulary, n_best)
    )
    for doc_id, text in enumerate(texts):
        candidates = all_segmentations(library, f" {text}".replace(" ", "▁"))
        scores = [score(ids) for ids in candidates]
        assert [path.score for path in paths_by_doc[doc_id]] == sorted(
            scores, reverse=True
        )[:n_best]
        assert len({tuple(path.ids) for path in paths_by_doc[doc_id]}) == len(
            paths_by_doc[doc_id]
        )
        for path in paths_by_doc[doc_id]:
            assert library.decode(path.ids) == text
            assert score(path.ids) == path.score


def test_common_words_match_bpe_encoding(spark, library, vocabulary):
    text = "Information about the government is available in every public library."
    encoded_df = encode_texts(documents(spark, [(1, text)]), vocabulary)
    assert encoded_df.first().model_ids == library.encode(text)


def test_model_ids_match_sentencepiece_for_arbitrary_text(spark, library, vocabulary):
    rng = random.Random(4)
    alphabets = [
        "ab",
        " -=*\n\t",
        "etaoin shr",
        "01xX_ ",
        "жура дове",
        "中文的 😀🦉é\u0301\x00",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 300)))
        for alphabet in alphabets * 40
    ]
    texts += [
        prose("long", 20_000),
        "a" * 100_001,
        " " * 999,
        "".join(rng.choices("ACGT", k=9999)),
    ]
    encoded_df = encode_texts(documents(spark, enumerate(texts)), vocabulary)
    actual = encoded_df.orderBy("doc_id").collect()
    assert [row.model_ids for row in actual] == library.encode(texts)
    assert all(row.round_trip for row in actual)
    score_gains = [row.score - vocabulary.scores[row.model_ids].sum() for row in actual]
    assert min(score_gains) >= 0 and max(score_gains) > 0


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(get_default_piece_model_path().read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(3)
    for piece in model.pieces:
        piece.score = -rng.randrange(1, 2**16) / 2**12
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(model.SerializeToString())

    texts = [prose(n, 6) for n in range(20)] + ["Tabs\tand 🦉 fall back\non bytes."]
    encoded_df = encode_texts(
        documents(spark, enumerate(texts)), load_vocabulary(model_path), 5
    )
    assert encoded_df.where("ids != model_ids").count() == 0
    paths_by_doc = group_by_document(encoded_df)
    processor = SentencePieceProcessor(model_file=str(model_path))

    def score(ids) -> float:
        return sum(
            processor.get_score(piece_id)
            for piece_id in ids
            if not processor.is_byte(piece_id)
        )

    for doc_id, text in enumerate(texts):
        expected = processor.nbest_encode(text, nbest_size=5)
        assert paths_by_doc[doc_id][0].ids == expected[0]
        assert [score(path.ids) for path in paths_by_doc[doc_id]] == [
            score(ids) for ids in expected
        ]


def test_edge_case_texts_round_trip(spark, vocabulary):
    rows = [*edge_case_rows(), (1, "<s></s><unk><0x41>"), (2, "  two  spaces  ")]
    encoded_df = encode_texts(documents(spark, rows), vocabulary, n_best=2)
    expected = Counter((doc_id, text or "", True) for doc_id, text, *_ in rows)
    decoded_rows = decode_ids(encoded_df, vocabulary).collect()
    assert (
        Counter((row.doc_id, row.text, row.round_trip) for row in decoded_rows)
        == expected
    )
    assert all(
        row.n_tokens == len(row.ids) and not {0, 1, 2} & {*row.ids}
        for row in decoded_rows
    )


def test_decode_handles_null_special_and_invalid_ids(spark, library, vocabulary):
    word_ids = library.encode("word")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, utf8_lead_byte_id],
        [*word_ids, None, 10**6, -1],
    ]
    ids_df = table(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    expected_texts = [None, "", "word", "word�", "word" + " ⁇ " * 3]
    assert row_multiset(decode_ids(ids_df, vocabulary), "doc_id", "text") == Counter(
        enumerate(expected_texts)
    )


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert encode_texts(documents(spark, []), vocabulary).count() == 0
    row = encode_texts(documents(spark, [(1, None)]), vocabulary).first()
    assert (row.ids, row.score, row.alternatives, row.model_ids) == ([], 0, [], [])
