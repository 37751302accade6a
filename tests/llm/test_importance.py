import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from policymill.llm.importance import ImportanceModel, gumbel_top_k, select_by_example
from policymill.llm.words import split_words, word_prefixes, word_shapes
from tests.llm.plain import EDGE_CASE_DOCS, generate_words
from tests.support import make_df, collect_sorted_rows

EXAMPLES_SCHEMA = "doc_id bigint, wanted boolean"


def test_log_weight_is_target_to_raw_log_likelihood_ratio(table):
    training_df = table(
        [("a a", True, True), ("b b", True, False)],
        "text string, in_raw boolean, in_target boolean",
    )
    weights_df = ImportanceModel.fit(training_df, prior_count=1).weigh(
        table([(1, "A a"), (2, "b"), (3, "c"), (4, "a " * 5000)])
    )
    # The target has half of all n-grams, so its expected counts are 1 for 'a' and 0.5 for 'a a'; observed counts are double.
    # Both texts have the same word shapes, so shape features have zero weight.
    unigram_weight = math.log(3 / 2)
    bigram_weight = math.log(2 / 1.5)
    expected = [
        2 * unigram_weight + bigram_weight,
        math.log(1 / 2),
        0,
        (5000 * unigram_weight + 4999 * bigram_weight) * 512 / (5000 + 2 * 4999),
    ]
    assert [
        weight
        for _, weight in collect_sorted_rows(weights_df.select("doc_id", "log_weight"))
    ] == pytest.approx(expected)


def test_word_shapes_encode_case_digits_punctuation_and_repetition():
    texts = pa.array(["Ab cd, cd,", None, "cd,\nÉé 42 "])
    shapes = word_shapes(texts, split_words(texts))
    decoded_shapes = [
        chr(shape >> 9) + chr(shape >> 1 & 255) + "+" * (shape & 1)
        for shape in shapes.values.tolist()
    ]
    assert (decoded_shapes, shapes.counts.tolist()) == (
        ["Aa", "a,", "a,+", "a,", "aa", "00"],
        [3, 0, 3],
    )


def test_word_prefixes_match_up_to_common_prefix_length():
    prefixes = word_prefixes(
        pa.array(["Grumbling ox", None, " \n", "grumpy\tOX", "grum"]), (4, 8)
    )
    first, second, third = (prefixes.of(text_index) for text_index in (0, 3, 4))
    assert prefixes.counts.tolist() == [4, 0, 0, 4, 2]
    assert (first == second).tolist() == [True, False, True, True] and (
        first[:2] == third
    ).tolist() == [True, False]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights_df = spark.range(90_000).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("text_hash"),
        F.log(1 + 2.0 * (F.col("id") % 3)).alias("log_weight"),
    )
    sampled_df = gumbel_top_k(weights_df, 1800)
    counts = [
        count
        for _, count in collect_sorted_rows(
            sampled_df.where("selected").groupBy(F.col("doc_id") % 3).count()
        )
    ]
    assert sum(counts) == 1800 and counts == pytest.approx([200, 600, 1000], abs=75)
    assert sampled_df.select("draw").distinct().count() == 90_000
    assert collect_sorted_rows(
        gumbel_top_k(weights_df.repartition(5), 1800).where("selected")
    ) == collect_sorted_rows(sampled_df.where("selected"))


def test_filters_unlabelled_documents_by_quality(spark, table):
    rng = random.Random(1)
    # Every fifth document is synthetic low-quality text.
    rows = [
        (
            n,
            ("$$$ " if n % 5 == 0 else " ").join(
                generate_words(rng, rng.randint(20, 400))
            ),
        )
        for n in range(900)
    ]
    examples_df = make_df(spark, [(n, n % 5 != 0) for n in range(400)], EXAMPLES_SCHEMA)
    selected_ids = {
        row.doc_id
        for row in select_by_example(table(rows), examples_df)
        .where("selected")
        .collect()
    }
    assert selected_ids >= {n for n in range(400, 900) if n % 5}
    assert len([n for n in selected_ids if n % 5 == 0]) <= 3
    assert (
        select_by_example(table(rows), examples_df, k=50).where("selected").count()
        == 50
    )


def test_excludes_documents_with_unseen_variants_of_avoided_words(spark, table):
    rng = random.Random(2)

    def generate_text(doc_id: int) -> str:
        # Every fifth document contains three variants of a synthetic insult, each unique to that document.
        insults = [
            f"grumbl{rng.getrandbits(32):x}" for _ in range(3 * (doc_id % 5 == 0))
        ]
        words = [*generate_words(rng, rng.randint(50, 300)), *insults]
        return " ".join(rng.sample(words, len(words)))

    docs_df = table(
        [*((n, generate_text(n)) for n in range(900)), (900, None), (901, "")]
    )
    examples_df = make_df(spark, [(n, True) for n in range(400)], EXAMPLES_SCHEMA)
    avoided_df = table(
        [*((n,) for n in range(0, 400, 5)), (0,), (None,), (900,)], "doc_id bigint"
    )
    for k in (None, 10_000):
        selection_df = select_by_example(docs_df, examples_df, k, avoided=avoided_df)
        assert collect_sorted_rows(selection_df.where("selected").select("doc_id")) == [
            (n,) for n in range(900) if n % 5
        ]
    assert (
        select_by_example(docs_df, examples_df.limit(0), avoided=avoided_df)
        .where("selected")
        .count()
        == 900
    )


def test_avoid_weight_is_independent_of_document_length(table):
    # 'grumbler' is a synthetic insult.
    examples = [("fine", True, True, False), ("fine grumbler", True, False, True)] * 20
    model = ImportanceModel.fit(
        table(
            examples,
            "text string, in_raw boolean, in_target boolean, in_avoided boolean",
        )
    )
    passage = "grumbler " + "fine " * 254 + "grumbler "
    max_insults_per_window = [
        ("grumbler", 1),
        (passage, 2),
        *(
            ("fine " * offset + passage + "fine " * (19_744 - offset), 2)
            for offset in (0, 1, 10_100, 19_744)
        ),
        ("grumbler " + "fine " * 255 + "grumbler", 1),
        ("grumbler " * 1000, 256),
        ("fine " * 1000, 0),
        ("", 0),
        (None, 0),
    ]
    docs_df = table(
        [(doc_id, text) for doc_id, (text, _) in enumerate(max_insults_per_window)]
    )
    weights = [
        weight
        for _, weight in collect_sorted_rows(
            model.weigh(docs_df).select("doc_id", "avoid_weight")
        )
    ]
    assert weights[0] > 0 and weights == pytest.approx(
        [count * weights[0] for _, count in max_insults_per_window]
    )


@pytest.mark.parametrize(
    "examples", [[], [(9004, True), (9004, True), (None, False), (9005, None)]]
)
def test_excludes_only_blank_texts_when_a_label_class_is_missing(
    spark, table, examples
):
    selection_df = select_by_example(
        table([*EDGE_CASE_DOCS, (1, "long " * 700_000)]),
        make_df(spark, examples, EXAMPLES_SCHEMA),
    )
    assert collect_sorted_rows(selection_df.where("selected").select("doc_id")) == [
        (None,),
        (1,),
        (9004,),
        (9004,),
        (9004,),
        (9005,),
    ]
    assert collect_sorted_rows(
        selection_df.where("log_weight is null").select("draw")
    ) == [(7,), (8,), (9,), (10,)]


def test_empty_input_returns_no_rows(spark, table):
    assert (
        select_by_example(
            table([]), make_df(spark, [(1, True)], EXAMPLES_SCHEMA)
        ).count()
        == 0
    )
