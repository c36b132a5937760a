import random

from ledgerloom.llm.url_rules import apply_url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def check(spark, urls, rules=RULES, **options):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, url_check string")
    table = spark.createDataFrame(rules, "host string, path string, action string")
    found = apply_url_rules(pages, table, **options).orderBy("page_id").collect()
    return [tuple(row.url_check) for row in found]


def test_parts_and_longest_rule(spark):
    urls = ["HTTP://WWW.Example.NET/en/a?b=/#c", "https://example.net/de/", "http://a.example.com/de/x", "x://nexample.com/de/",
            "http://a.org#/fr/", "http://a.org/fr/://b", "no scheme/fr/", None, "", "http://É.net/"]
    assert check(spark, urls) == [
        ("www.example.net", "/en/a", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("a.example.com", "/de/x", "example.com/de/", "block"), ("nexample.com", "/de/", None, "allow"),
        ("a.org", "", None, "allow"), ("a.org", "/fr/://b", "org/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("É.net", "/", "net/", "block"),
    ]


def test_sweep_agrees_with_trying_every_rule(spark, monkeypatch):
    draw = random.Random(8)
    hosts = [".".join(draw.choices(["a", "b", "ab", "c-d", "x"], k=draw.randint(1, 4))) for _ in range(60)]
    rules = [(draw.choice(hosts), "/" + "".join(draw.choices("ab/", k=draw.randint(0, 3))), draw.choice(["allow", "block"])) for _ in range(80)]
    urls = [f"h://{draw.choice(hosts)}/{''.join(draw.choices('ab/', k=4))}" for _ in range(300)]
    expected = []
    for url in urls:
        host, _, path = url[4:].partition("/")
        fits = [(len(h + p), h + p, action) for h, p, action in rules if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        best = max(fits, default=(0, None, "block"))
        expected.append((host, "/" + path, best[1], best[2]))
    assert check(spark, urls, rules, otherwise="block") == expected
    monkeypatch.setattr("ledgerloom.llm.url_rules.RULES_PER_SLICE", 17)
    assert check(spark, urls, rules, otherwise="block") == expected


def test_no_rules_and_no_pages(spark):
    assert check(spark, ["http://a.net/"], rules=[]) == [("a.net", "/", None, "allow")]
    assert check(spark, []) == []
