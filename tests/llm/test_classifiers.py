"""Test held-out accuracy of the quality, toxicity and language models. Insults and low-quality texts are synthetic."""

from itertools import product

import numpy as np
import pytest

from leanrows.llm import quality
from leanrows.llm.deobfuscation import Deobfuscator, build_lattice, with_restored_text
from leanrows.llm.language import LanguageModel, with_language
from leanrows.llm.quality import QualityModel, encode_chunks, with_quality
from leanrows.llm.sampling import SampleLimits, collect_training_sample
from leanrows.llm.toxicity import ToxicityModel, drop_toxic, with_toxicity
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.llm.corpora import SYLLABLES, perturb_text, generate_text, words

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ["blorgit", "zimbsock", "quivdump"]


def generate_toxic_text(rng, word_count: int) -> str:
    tokens = [*words(rng, word_count), *rng.choices(INSULTS, k=2)]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(
    documents, table, rng
):
    docs = documents([(doc_id, generate_text(rng, 20)) for doc_id in range(2_000)])
    labels = table(
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 30)) for doc_id in range(3_000)]
        + [(5, None), (None, 1)],
    )
    sample = collect_training_sample(docs, labels, SampleLimits(rows=200), seed=1)
    assert 150 < len(sample) <= 200 and sum(label for _, label in sample) >= 25
    truncated = collect_training_sample(
        docs.repartition(5), labels, SampleLimits(rows=200, text_bytes=5_000), seed=1
    )
    assert (
        truncated == sample[: len(truncated)]
        and 4_500 < sum(len(text) for text, _ in truncated) <= 5_000
    )


def test_sample_removes_near_duplicates(documents, table, rng):
    original = generate_text(rng, 300)
    docs = documents([(doc_id, perturb_text(rng, original, 1)) for doc_id in range(50)])
    assert (
        len(
            collect_training_sample(
                docs,
                table(LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)]),
                SampleLimits(),
                seed=1,
            )
        )
        == 1
    )


def test_sample_deduplicates_by_doc_id(documents, table, rng):
    texts = [generate_text(rng, 20) for _ in range(300)]
    docs = documents([*((1, text) for text in texts), (2, "other")])
    labels = table(LABEL_SCHEMA, [(1, 0), (1, 1), (2, 0)])
    assert set(
        collect_training_sample(docs, labels, SampleLimits(rows=10), seed=1)
    ) == {(min(texts), 1), ("other", 0)}


def test_quality_model_classifies_held_out_documents(documents, table, rng, odd_rows):
    corruptions = [
        " | ".join,
        "$$$ ".join,
        lambda tokens: " ".join(token for token in tokens[:10] for _ in range(6)),
    ]
    texts = [
        generate_text(rng, 60) if n % 2 else rng.choice(corruptions)(words(rng, 60))
        for n in range(400)
    ]
    docs = documents([*enumerate(texts), *odd_rows])
    model = QualityModel.fit(
        docs,
        table(LABEL_SCHEMA, [(n, n % 2) for n in range(200)] + [(9_000, 0)]),
        steps=150,
    )
    scored = with_quality(docs, model)
    scores = dict(collect_rows(scored.select("doc_id", "quality")))
    assert np.mean([(scores[n] >= 0.7) == n % 2 for n in range(200, 400)]) >= 0.98
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9_000] == scores[9_001]
    )
    assert_same_rows(scored.drop("quality"), docs)
    assert (
        model.probability(
            f"{generate_text(rng, 300)} {' | '.join(words(rng, 3_000))}".encode()
        )
        < 0.5
    )


@pytest.mark.parametrize("length", [6, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(rng, length):
    text = rng.randbytes(length)
    chunks = [chunk.astype(np.uint8).tobytes() for chunk in encode_chunks(text)]
    assert all(
        any(text[start : start + 6] in chunk for chunk in chunks)
        for start in range(length - 5)
    )


def test_gradient_matches_finite_differences(rng):
    texts = [generate_text(rng, 70), "ha ha ha ha ha", generate_text(rng, 40).upper()]
    labels = np.array([1.0, 0.0, 0.0])
    trained_weights = QualityModel.train(list(zip(texts, labels)), steps=5).weights
    weights = trained_weights._make(
        param.astype(np.float64) for param in trained_weights
    )
    gradients = quality.compute_gradient(
        weights, [encode_chunks(text.encode()) for text in texts], labels
    )

    def compute_loss(**overrides: np.ndarray) -> float:
        probs = np.array(
            [
                QualityModel(weights._replace(**overrides)).probability(text.encode())
                for text in texts
            ]
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for (name, param), gradient in zip(weights._asdict().items(), gradients):
        step = 1e-7 * np.random.default_rng(0).standard_normal(param.shape)
        central_difference = (
            compute_loss(**{name: param + step}) - compute_loss(**{name: param - step})
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-3)


def test_toxicity_model_detects_obfuscated_held_out_documents(
    documents, table, rng, odd_rows
):
    train_rows = [
        (n, generate_toxic_text(rng, 60) if n % 4 == 0 else generate_text(rng, 60))
        for n in range(400)
    ]
    obfuscations = [
        "BLORGIT zimbsocks",
        "bl0rg1t z!mb$0ck",
        "b l o r g i t, q.u.i.v.d.u.m.p",
        "bloooorgit quiiivdummmp",
    ]
    toxic = [
        f"{generate_text(rng, 30)} {obfuscation}! {generate_text(rng, 30)}"
        for obfuscation in obfuscations
    ]
    toxic.append(f"{generate_text(rng, 20_000)} {generate_toxic_text(rng, 10)}")
    clean = [
        *enumerate(
            [
                *(generate_text(rng, 200) for _ in range(50)),
                "In 1999 I paid $5 for a b c mp3s.",
            ],
            600,
        ),
        *odd_rows,
    ]
    held_out = documents([*enumerate(toxic, 500), *clean])
    model = ToxicityModel.fit(
        documents(train_rows).union(held_out),
        table(LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)]),
    )
    assert_same_rows(drop_toxic(held_out, model), documents(clean))

    restored = with_restored_text(
        documents([(1, "Bl0rg1t, z i m b s o c k: 1999!"), (2, None)]),
        model.deobfuscator,
    )
    assert collect_values(restored, "restored_text") == ["blorgit, zimbsock: 1999!", ""]


def test_toxicity_model_distinguishes_insults_from_benign_words_with_same_stem(
    documents, table, rng
):
    def generate_text_with(*extra_words: str) -> str:
        return " ".join([generate_text(rng, 30), *extra_words, generate_text(rng, 30)])

    toxic = [
        generate_text_with(*[f"grub{suffix}" for suffix in words(rng, 3, "es")])
        for _ in range(100)
    ]
    clean = [
        generate_text_with("grub", "grubstake" if n < 6 else "") for n in range(300)
    ]
    labels = table(LABEL_SCHEMA, [(n, int(n < 100)) for n in range(400)])
    model = ToxicityModel.fit(documents(list(enumerate(toxic + clean))), labels)
    assert model.probability(generate_text_with("grubzap", "grubvox", "grubkin")) >= 0.7
    assert (
        model.probability(generate_text_with(*["grub", "grubstake"] * 10))
        == model.probability("")
        < 0.1
    )


@pytest.mark.parametrize("stretch", ["1ll3g4l", "a b.c d", "n0000o", "$|+"])
def test_viterbi_finds_minimum_cost_path(stretch):
    model = Deobfuscator(np.random.default_rng(3).exponential(2.0, 30**4))

    def path_cost(path: tuple) -> float:
        total = sum(penalty for _, penalty in path)
        context = 0
        for character in "".join(decoded for decoded, _ in path) + " ":
            non_letter_code = (
                27 if character.isdigit() else 28 if character in "$|+" else 0
            )
            ngram = context * 30 + (
                ord(character) - 96 if character.isalpha() else non_letter_code
            )
            total = total + (model.costs[ngram] if ngram else 0)
            context = ngram % 30**3 if ngram % 30 else 0
        return total

    assert model.decode(stretch) == "".join(
        decoded for decoded, _ in min(product(*build_lattice(stretch)), key=path_cost)
    )


def test_language_model_classifies_held_out_documents_within_families(
    documents, table, rng, odd_rows
):
    languages = rng.choices(list(SYLLABLES), k=600)
    rows = [
        (n, generate_text(rng, rng.randint(8, 60), language))
        for n, language in enumerate(languages)
    ]
    docs = documents(
        [
            *rows,
            *odd_rows,
            (700, f"{generate_text(rng, 300, 'de')} {generate_text(rng, 9_000, 'fr')}"),
        ]
    )
    model = LanguageModel.fit(
        docs,
        table(
            "doc_id bigint, label string", [*enumerate(languages[:300]), (9_000, "xx")]
        ),
    )
    assert {
        family: classifier.classes for family, classifier in model.within.items()
    } == {
        "germanic": ("de", "en", "nl"),
        "romance": ("es", "fr"),
    }
    scored = with_language(docs, model)
    predictions = {
        doc_id: prediction
        for doc_id, *prediction in collect_rows(
            scored.select("doc_id", "lang_pred", "lang_score")
        )
    }
    assert np.mean([predictions[n][0] == languages[n] for n in range(300, 600)]) >= 0.99
    assert [predictions[n] for n in range(9_000, 9_004)] == [["und", 0.0]] * 4
    assert (
        predictions[9_004][0] in SYLLABLES
        and predictions[9_005][0] == "en"
        and predictions[700][0] == "fr"
    )
    assert all(0 <= score <= 1 for _, score in predictions.values())
    assert_same_rows(scored.drop("lang_pred", "lang_score"), docs)


@pytest.mark.parametrize(
    ("kind", "apply", "label", "answer"),
    [
        (QualityModel, with_quality, "int", (0.5,)),
        (ToxicityModel, with_toxicity, "int", (0.5,)),
        (LanguageModel, with_language, "string", ("und", 0.0)),
    ],
)
def test_empty_training_set_gives_neutral_predictions(
    documents, table, kind, apply, label, answer
):
    model = kind.fit(documents([]), table(f"doc_id bigint, label {label}", []))
    docs = documents([(1, "s0me text")])
    assert apply(documents([]), model).isEmpty()
    assert_same_rows(apply(docs, model).drop(*docs.columns), [answer])


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(
    documents, table, rng, label
):
    docs = documents([(n, generate_text(rng, 30)) for n in range(40)])
    labels = table(LABEL_SCHEMA, [(n, label) for n in range(20)])
    assert set(
        np.round(
            collect_values(
                with_toxicity(docs, ToxicityModel.fit(docs, labels)), "toxicity"
            )
        )
    ) == {label}
