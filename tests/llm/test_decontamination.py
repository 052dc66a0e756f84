"""Planted benchmark items are found, and texts without any are left alone."""

import random

from tallyspark.llm.decontamination import common_words, find_leaks, without_leaks

DRAW = random.Random(11)
COMMON = "the of and to in is that for with on as at by".split()
RARE = ["".join(DRAW.choice("aeioustrnlm") for _ in range(7)) for _ in range(3000)]


def prose(n):
    return [DRAW.choice(COMMON) if DRAW.random() < 0.5 else DRAW.choice(RARE) for _ in range(n)]


def test_common_words_is_the_longest_common_subsequence():
    assert common_words("a b c d".split(), "x b a c x d".split()) == 3
    assert common_words([], ["a"]) == common_words(["a"], []) == 0


def test_planted_items_are_found(spark):
    items = [(k, " ".join(prose(DRAW.randrange(15, 56)))) for k in range(60)]
    docs, planted = [], set()
    for k in range(300):
        text = prose(DRAW.randrange(1, 400))
        if k % 5 == 0:
            item = items[k % 60]
            copy = item[1].upper().split() if k % 2 else item[1].split()
            if k % 3 == 0:  # a paraphrase: every eighth word is another
                copy[3::8] = prose(len(copy[3::8]))
            at = DRAW.randrange(len(text))
            text[at:at] = copy
            planted.add((k, item[0]))
        docs.append((k, "\n".join([" ".join(text[:50]), " ".join(text[50:])])))
    docs += [(900, None), (901, ""), (None, items[0][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items + [(98, None), (99, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found == planted
    assert without_leaks(documents, benchmark).count() == len(docs) - len({d for d, _ in planted})
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def hidden_copies(items, every):
    """Documents made up to hold one item each, word for word, and the expected pairs."""
    docs = [(k, " ".join(prose(60) + text.split() + prose(60))) for k, (_, text) in enumerate(items) if k % every == 0]
    return docs, {(k, items[k][0]) for k, _ in docs}


def found_pairs(spark, docs, items):
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_copies_are_found_among_thousands_of_items(spark):
    items = [(k, " ".join(prose(DRAW.randrange(15, 61)))) for k in range(2500)]
    docs, planted = hidden_copies(items, 20)
    assert found_pairs(spark, docs, items) == sorted(planted)


def test_long_items_are_found_once(spark):
    items = [(k, " ".join(DRAW.choices(RARE, k=DRAW.randrange(250, 900)))) for k in range(60)]
    docs, planted = hidden_copies(items, 2)
    assert found_pairs(spark, docs, items) == sorted(planted)


def test_all_texts_of_an_item_id_are_sought(spark):
    items = [(k % 3, " ".join(prose(30))) for k in range(9)]
    docs, planted = hidden_copies(items, 1)
    assert found_pairs(spark, docs, items + items) == sorted(planted)
