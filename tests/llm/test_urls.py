"""All URLs in these tests are fictitious."""

from pyspark.sql.functions import col, when

from lapledger.llm import queries
from lapledger.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_words, run_library_sql, with_clashes

URL_PARSE_CASES = {
    None: ("", "", None),
    "": ("", "", None),
    "a.example.net/en/1": ("", "", None),
    "HTTP://A.Example.NET/en/X?q=/de/#f": ("a.example.net", "/en/X", "example.net/en/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net?x=/en/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "http://internet/": ("internet", "/", None),
    "x://É.example.com/de/\nb#?": ("É.example.com", "/de/\nb", "example.com/de/"),
    "://org/fr/?to=http://example.net/": ("org", "/fr/", "org/fr/"),
    "http://long.invalid" + "/ab" * 3_000: ("long.invalid", "/ab" * 3_000, None),
}


def pages(spark, rows):
    return with_clashes(
        make_dataframe(spark, "page_id long, url string, bad boolean", rows)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, scalable_plans):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_PARSE_CASES)]
    rules = [Rule(ALLOW, "net", "/"), *queries.URL_RULES]
    actual = collect_sorted_rows(
        classify_urls(pages(spark, [*rows, *[(None, None, None)] * 2]), rules),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert actual[:2] == [(None, "", "", None, ALLOW)] * 2
    assert actual[2:] == [
        (page_id, *parts, verdicts.get(parts[2], ALLOW))
        for page_id, parts in enumerate(URL_PARSE_CASES.values())
    ]


def test_pattern_tree_generalises_paths_merges_branches_and_blocks_bad_urls(
    spark, like_a_cluster, scalable_plans
):
    names = sorted(set(generate_words(0, 40, letters="ghijklmn")))
    labelled = [
        (f"a.invalid/{section}/{i}", i == 0)
        for section in ("news", "sport")
        for i in range(40)
    ]
    labelled += [
        (f"a.invalid/{section}/{name}", True)
        for section in ("tag", "print")
        for name in names
    ]
    labelled += [
        (f"b.invalid/user/{name}/{leaf}", leaf == "spam")
        for name in names
        for leaf in ("about", "spam")
    ]
    labelled += [
        ("c.invalid/once/1", True),
        *((f"d.invalid/{i}", True) for i in range(30)),
    ]
    expected_by_url = {
        "a.invalid/news/777": ("/*0/{n}", ALLOW),
        "a.invalid/sport/778": ("/*0/{n}", ALLOW),
        "a.invalid/tag/unseen": ("/*100/*", BLOCK),
        "a.invalid/print/unseen": ("/*100/*", BLOCK),
        "a.invalid/tag/pardoned": ("/*100/*", ALLOW),
        "b.invalid/user/newcomer/spam": ("/user/*/spam", BLOCK),
        "b.invalid/user/newcomer/about": ("/user/*/about", ALLOW),
        "c.invalid/once/2": ("/*/*", ALLOW),
        "d.invalid/777": ("/{n}", BLOCK),
        "e.invalid/tag/unseen": ("/*/*", ALLOW),
    }
    rows = [(-1, f"http://{url}", is_bad) for url, is_bad in labelled] + [
        (page_id, f"http://{url}", None) for page_id, url in enumerate(expected_by_url)
    ]
    classified_df = classify_urls(
        pages(spark, rows), [Rule(ALLOW, "a.invalid", "/tag/pardoned")]
    ).where(col("page_id") >= 0)
    actual = collect_sorted_rows(
        classified_df, "page_id", "template", "verdict", "purity"
    )
    assert [row[1:3] for row in actual] == list(expected_by_url.values())
    assert actual[7][3] == (1 + 5 * ((1 + 5 * 0.2) / 6)) / 6


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(classify_urls(pages(spark, []))) == []


def test_rule_based_verdicts_match_reference_sql(spark, data_dir, scalable_plans):
    dataset_dir = data_dir / "sf0.01"
    classified_df = queries.url_verdicts(spark, str(dataset_dir))
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", rule_verdict),
        run_library_sql(dataset_dir, "url_rules", "pages"),
    )
    assert collect_sorted_rows(classified_df.select("verdict").distinct()) == [
        (ALLOW,),
        (BLOCK,),
    ]
