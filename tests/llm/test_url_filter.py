"""All URLs in this module are synthetic test data."""

import random

import pytest

from shelterlake.llm import queries, queries_sql
from shelterlake.llm.url_filter import (
    apply_rules,
    classify_urls,
    build_lexical_features,
    train_url_model,
)
from shelterlake.session import create_local_dataframe
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns
from tests.support import to_multiset

URL_RULE_CASES = [
    (
        "http://A.Example.NET/en/X?q=/de/#top",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x=/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("a?b://É.org/fr/\nc://d", "É.org", "/fr/\nc://d", "org/fr/", "allow"),
    ("http://" + "a." * 20_000 + "org/", "a." * 20_000 + "org", "/", None, None),
    ("example.com/de/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "url string, verdict string")
    )


def generate_labelled_url(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    domain = generate_text(seed, 3).replace(" ", "")
    if seed % 3 == 0:
        return (
            f"https://{domain}.{rng.choice(['org', 'com'])}/{generate_text(seed, 1)}.html",
            "allow",
        )
    if seed % 3 == 1:
        return f"https://{domain}.zzz/{generate_text(seed, 1)}.html", "block"
    return f"https://{domain}.com/{rng.getrandbits(40)}.html?a={seed}&b=1", "block"


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    urls_df = make_labelled_urls_df(
        spark, [(row[0], "stale") for row in URL_RULE_CASES]
    )
    rule_matches_df = apply_rules(urls_df, queries.URL_RULES)
    assert to_multiset(
        rule_matches_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(URL_RULE_CASES)

    examples = [generate_labelled_url(seed) for seed in range(900)]
    train_df = make_labelled_urls_df(
        spark, [*examples[:600], (None, "block"), ("x", None)]
    )
    model = train_url_model(train_df, trees=4)
    predictions_df = classify_urls(
        make_labelled_urls_df(spark, examples[600:]), model
    ).select("url", "verdict")
    assert (to_multiset(predictions_df) & to_multiset(examples[600:])).total() >= 295

    classified_df = classify_urls(urls_df, model, queries.URL_RULES)
    assert to_multiset(
        classified_df.drop("host", "path", "rule", "verdict", "block_score")
    ) == to_multiset(urls_df.drop("verdict"))
    rule_verdicts = {row[0]: row[4] for row in URL_RULE_CASES}
    for row in classified_df.collect():
        assert row.verdict == (
            rule_verdicts[row.url] or ("block" if row.block_score > 0.5 else "allow")
        )


def test_lexical_features(spark):
    parsed_df = apply_rules(
        make_labelled_urls_df(spark, [("x://a-1.b/c/2?d=3&e", None), ("aabc", None)]),
        [],
    )
    features = [column.alias(name) for name, column in build_lexical_features().items()]
    plain_text_row, full_url_row = parsed_df.orderBy("url").select(*features).collect()
    assert plain_text_row.entropy == pytest.approx(1.5)
    assert full_url_row[:8] == (19, 5, 4, 5, 2, 2, 1, 3 / 19) and full_url_row[9:] == (
        2,
        1,
    )


@pytest.mark.parametrize(
    "rows, verdict", [([], "allow"), ([("http://a/", "block")], "block")]
)
def test_falls_back_to_class_prior_when_training_data_lacks_a_class(
    spark, rows, verdict
):
    model = train_url_model(make_labelled_urls_df(spark, rows))
    assert (
        classify_urls(make_labelled_urls_df(spark, [("http://b/", None)]), model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(make_labelled_urls_df(spark, []), model).isEmpty()


def test_sample_matches_sql(spark, sample_root):
    columns, expected = run_sql(
        queries_sql.URL_RULE_MATCHES, sample_root / "sf0.01", "pages"
    )
    result_df = queries.classify_page_urls(spark, str(sample_root / "sf0.01"))
    assert to_multiset(result_df.select(*columns)) == to_multiset(expected)
    assert set(to_multiset(result_df.select("verdict"))) == {("allow",), ("block",)}
