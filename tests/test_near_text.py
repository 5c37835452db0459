import random

import pytest
from pyspark.sql.functions import col

from rollmatch.operators import near_text
from tests.helpers import to_multiset, edit_distance, frame

LETTERS = "abé🌿"


def generate_variants(rng, base_texts, count):
    variants = set()
    while len(variants) < count:
        text = rng.choice(base_texts)
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *LETTERS])
                + text[index + rng.randint(0, 1) :]
            )
        variants.add((rng.choice("gggh"), text))
    return sorted(variants)


@pytest.mark.parametrize("few_texts", [2, 12, 48, 1000])
def test_finds_all_similar_pairs_at_any_split_depth(spark, monkeypatch, few_texts):
    monkeypatch.setattr(near_text, "FEW_TEXTS", few_texts)
    rng = random.Random(few_texts)
    base_texts = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (0, 1, 2, 3, 5, 7, 8, 9, 16, 31)
    ]
    left = generate_variants(rng, base_texts, 400)
    right = generate_variants(rng, base_texts, 400)
    distances = (
        (left_group, left_text, right_text, edit_distance(left_text, right_text))
        for left_group, left_text in left
        for right_group, right_text in right
        if left_group == right_group and abs(len(left_text) - len(right_text)) <= 2
    )
    expected = [pair for pair in distances if pair[-1] in (1, 2)]
    rows = [
        (*variant, variant in left, variant in right) for variant in {*left, *right}
    ]
    df = frame(spark, "g string, t string, l boolean, r boolean", rows)
    actual_df = near_text.find_similar_pairs(df, "t", col("l"), col("r"), ["g"])
    assert len(expected) > 1000
    assert to_multiset(actual_df) == to_multiset(expected)
