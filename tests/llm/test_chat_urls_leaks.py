"""Conversations, url verdicts and benchmark leaks. All texts, chats and urls here are made up."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerforge.llm import chat, decontaminate, urls


def test_snapshots_collapse(spark):
    full = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    logs = {1: full[:2], 2: full, 3: full, 4: full[:1], 5: [("user", "hi"), ("assistant", "other")], 6: [(None, "")], 7: full[1:], None: full[:3] + [("user", "x")]}
    rows = [(c, i, role, text, "x") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert sorted(found, key=str) == [2, 5, 6, 7, None]
    assert found[2].n_turns == 4
    assert found[5].text == "<|user|>\nhi<|end|>\n<|assistant|>\nother<|end|>\n"
    assert found[6].text == "<|unknown|>\n<|end|>\n"
    assert chat.format_conversations(rows.limit(0)).count() == 0


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.example.COM/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.com", "x.com", "", None, None), ("x://É.Net/es/#a", "É.net", "/es/", "net/es/", "block"),
    ("http://a?b://c/d", "a", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None)])
def test_rules(spark, url, host, path, rule, verdict):
    rows = urls.with_host_and_path(spark.createDataFrame([(url,)], "url string")).withColumn("best", urls.best_rule(RULES))
    assert tuple(rows.select("host", "path", "best.rule", "best.verdict").first()) == (host, path, rule, verdict)


def test_classifier_on_held_out_urls(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeinrst", k=6))
    rows = [(i, f"{word()}.{'cheap-pills' if i % 2 else 'library'}.org", f"/{word()}", float(i % 2)) for i in range(400)]
    rows = spark.createDataFrame(rows, "id int, host string, path string, blocked double")
    model = urls.train(rows.filter("id < 200"))
    found = model.transform(urls.with_features(rows.filter("id >= 200")))
    assert found.filter("prediction = blocked").count() >= 190


def test_judge_odd_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", 0), (1, "http://a.com/x", 0), (None, None, 0)], "page_id long, url string, host int")
    found = urls.judge(pages, RULES).collect()
    assert [r.verdict for r in found] == ["allow"] * 3
    assert urls.judge(pages.limit(0), RULES).count() == 0


def brute(docs, items, likeness):
    import re
    from collections import Counter

    def grams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = set()
    for doc_id, text in docs:
        own = grams(text)
        for item_id, item in items:
            want = grams(item)
            for i in range(len(own) if want else 0):
                a, b = Counter(own[i:i + len(want)]), Counter(want)
                both = sum((a & b).values())
                if both >= likeness * (a.total() + b.total() - both):
                    found.add((doc_id, item_id))
    return found


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    prose = lambda n: [rng.choice(("the", "of", "and")) if rng.random() < 0.3 else "w" + str(rng.randrange(4000)) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(12, 60)))) for i in range(15)] + [(90, None), (91, "too short"), (92, "ha " * 20), (1, "a b c d e f")]
    docs = [(900, None), (901, ""), (902, "one two three four"), (903, "ha " * 50), (None, items[3][1])]
    for i in range(60):
        item = items[i % 15][1].split()
        for _ in range(i // 15):
            item[rng.randrange(len(item))] = "edit"
        docs.append((i, " ".join(prose(rng.randrange(0, 80)) + item + prose(rng.randrange(0, 80))).title() + "!"))
    for i in range(15):
        item = items[i][1].split()
        for cut in (10, len(item) // 2):
            docs.append((100 + i + cut * 100, " ".join(prose(i) + item[cut:] + item[:cut] + prose(30))))
    docs.append(docs[7])
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items_df = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    found = decontaminate.find_leaks(docs_df, items_df).collect()
    got, want = {(r.doc_id, r.item_id) for r in found}, brute(docs, items, 0.8)
    assert len(got) == len(found) and got == want and len(got) > 20
    assert decontaminate.find_leaks(docs_df.limit(0), items_df).count() == decontaminate.find_leaks(docs_df, items_df.limit(0)).count() == 0


def test_leaks_of_very_long_items(spark):
    """Items of thousands of words: one within a long text, one that repeats a single word, one cut short by the text's end."""
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    long, cut, around = prose(5000), prose(3000), prose(20_000)
    docs = [(1, " ".join(around + long + around)), (2, " ".join(around)), (3, "ha " * 9000), (4, " ".join(cut[:2700]))]
    items = [(1, " ".join(long)), (2, "ha " * 5000), (3, " ".join(cut))]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 20_000, 1.0), (3, 2, 0, 1.0), (4, 3, 0, 2696 / 2996)]
