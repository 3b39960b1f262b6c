from collections import Counter

import numpy as np
import pytest

from rampline.llm import gru
from rampline.llm.language import (
    _sample_segments,
    fit_language_model,
    identify_languages,
    filter_identified_docs,
)
from tests.llm.support import row_multiset, documents, edge_case_rows, prose

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "ak ol im un",
    "cc": "жу ра до ве",
    "dd": "sch eit zwö pf",
}


def make_labelled_rows(first_id: int, docs_per_language: int) -> list[tuple]:
    return [
        (first_id + n, prose((first_id, n), 5 + n % 60, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "ee"),
        (2, "12 34", "ff"),
        (3, "text", None),
        (None, "kalo", "aa"),
    ]
    return fit_language_model(
        documents(spark, make_labelled_rows(0, 40) + invalid_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.ByteGru(
        *(w.astype(np.float64) for w in gru.ByteGru.random(3, 4, rng).weights)
    )
    segments = rng.integers(97, 101, (5, 9))
    classes = np.array([0, 1, 2, 0, 1])
    segments[0, 4:] = gru.PAD

    def compute_loss() -> float:
        true_class_probs = network.label_positions(segments)[classes, :, np.arange(5)]
        return -np.log(true_class_probs[segments != gru.PAD]).mean()

    for weights, gradient in zip(network.weights, network.gradients(segments, classes)):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        loss_minus = compute_loss()
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_label_texts_matches_byte_by_byte_reference():
    rng = np.random.default_rng(2)
    network = gru.ByteGru.random(3, 4, rng)

    def compute_logits(segment: bytes, direction: int) -> np.ndarray:
        state, logits = np.zeros(4), []
        for byte in segment.lower():
            input_proj = network.inputs[:, direction * (gru.PAD + 1) + byte]
            hidden_proj = [
                state @ network.recurrent[gate, direction] for gate in range(3)
            ]
            update, reset = (
                np.clip(input_proj[gate] + hidden_proj[gate], 0, 1) for gate in range(2)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits.append(network.outputs[direction] @ state)
        return np.array(logits)

    def compute_mean_probs(text: bytes) -> np.ndarray:
        segments = [
            text[start : start + gru.SEGMENT_BYTES]
            for start in range(0, len(text), gru.SEGMENT_BYTES)
        ]
        bidirectional_logits = [
            compute_logits(segment, 0) + compute_logits(segment[::-1], 1)[::-1]
            for segment in segments
        ]
        exp_logits = np.exp(np.concatenate(bidirectional_logits) + network.bias.T)
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)

    texts = [rng.bytes(size) for size in (1, 2, 127, 128, 129, 700)]
    assert network.label_texts(texts) == pytest.approx(
        np.array([*map(compute_mean_probs, texts)]), abs=1e-5
    )


def test_identifies_language_of_held_out_documents(spark, model):
    rows = make_labelled_rows(1000, 50)
    unlabelled_df = documents(spark, [row[:2] for row in rows])
    predictions = dict(
        identify_languages(unlabelled_df, model).select("doc_id", "lang_pred").collect()
    )
    assert model.languages == tuple(SYLLABLES)
    assert np.mean([predictions[doc_id] == lang for doc_id, _, lang in rows]) >= 0.98


def test_predicts_language_per_byte_position(model):
    text = (
        prose(1, 20, SYLLABLES["aa"])[:64] + prose(1, 20, SYLLABLES["bb"])[:64]
    ).encode()
    labels = model.network.label_positions(np.frombuffer(text, np.uint8)[None]).argmax(
        axis=0
    )[:, 0]
    assert (labels[8:48] == 0).all() and (labels[80:120] == 1).all()


def test_prediction_uses_full_text_and_is_batch_independent(model):
    mixed_text = (
        f"{prose(1, 4000, SYLLABLES['aa'])} {prose(1, 9000, SYLLABLES['bb'])}".encode()
    )
    batch_probs = model.network.label_texts([b"kalo", mixed_text, b"x"])
    assert batch_probs[1].argmax() == 1
    assert batch_probs[0] == pytest.approx(
        model.network.label_texts([b"kalo"])[0], abs=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, [*edge_case_rows(), (1, "42 -- 😀")]), model
    ).collect()
    undetermined = Counter(
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    )
    assert undetermined == Counter([1, 9001, 9002, 9003, None])
    assert (
        sum(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions)
        == 9
    )


def test_filter_drops_non_alphabetic_and_mixed_texts_and_fills_missing_lang(
    spark, model
):
    mixed_text = " ".join(
        prose(1, 99, syllables)[:300] for syllables in SYLLABLES.values()
    )
    monolingual_text = prose(1, 50, SYLLABLES["cc"])
    docs_df = documents(
        spark,
        [
            (1, monolingual_text),
            (2, monolingual_text, "zz"),
            (3, mixed_text),
            (4, "123"),
            (5, None),
        ],
    )
    filtered_df = filter_identified_docs(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df, "doc_id", "lang", "found") == {
        (1, "cc", "extra"): 1,
        (2, "zz", "extra"): 1,
    }


def test_training_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [(n, prose(n, 300), "common") for n in range(300)] + [(900, "rare", "rare")]
    segments = _sample_segments(
        documents(spark, rows), 20, n_segments=20, max_languages=2
    )
    assert {lang: len(texts) for lang, texts in segments.items()} == {
        "common": 20,
        "rare": 1,
    }
    assert {len(text) for text in segments["common"]} == {gru.SEGMENT_BYTES}
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(documents(spark, rows), max_languages=1)


def test_training_segments_are_sampled_across_full_text(spark):
    docs_df = documents(
        spark, [(1, "".join(letter * 5000 for letter in "abcdefghij"), "aa")]
    )
    (segments,) = _sample_segments(
        docs_df, 20, n_segments=200, max_languages=1
    ).values()
    assert set(b"".join(segments)) == set(b"abcdefghij")


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_texts(spark):
    untrained_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "prose"), (2, "42")])
    assert row_multiset(
        identify_languages(docs_df, untrained_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert row_multiset(filter_identified_docs(docs_df, untrained_model), "doc_id") == {
        (1,): 1
    }
    assert identify_languages(documents(spark, []), untrained_model).count() == 0
