import re

from tests.llm.support import TextGenerator, table, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from wickline.llm.decontamination import find_benchmark_matches, contamination_report


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def test_finds_exactly_the_items_meeting_containment_threshold(spark, at_scale):
    gen = TextGenerator(3)
    items = list(
        enumerate(gen.text(size) for size in (5, 6, 8, 12, 20, 21, 36, 37, 70, 300))
    )
    texts = [None, "", "?!", "Two words!", "two words and more", gen.text(500)]
    for _ in range(150):
        words = gen.edited(gen.choice(items)[1], gen.choice([0, 0, 1, 2, 5])).split()
        leak = gen.choice([" ", ",\n", " ## "]).join(words[gen.choice([0, 0, 1, 4]) :])
        prefix, suffix = (gen.text(gen.choice([0, 0, 30, 400])) for _ in range(2))
        texts.append(f"{prefix} {gen.choice([leak, leak.upper()])} {suffix}")
    texts.append(f"{gen.text(100_000)} {items[0][1]} {items[0][1]}")
    docs = [*enumerate(texts), (None, items[3][1])]
    items += [
        (20, None),
        (21, ""),
        (22, "two words"),
        (None, items[2][1]),
        (23, items[3][1]),
    ]

    shingle_sets = {text: shingles(text) for _, text in docs + items}
    expected = [
        {
            "doc_id": doc_id,
            "item_id": item_id,
            "containment": overlap / len(shingle_sets[item]),
        }
        for doc_id, text in docs
        for item_id, item in items
        if shingle_sets[item]
        and 4 * (overlap := len(shingle_sets[item] & shingle_sets[text]))
        >= 3 * len(shingle_sets[item])
    ]
    matches = find_benchmark_matches(
        with_conflicting_columns(table(spark, "documents", docs + docs[:40])),
        with_conflicting_columns(table(spark, "benchmark", items + items[:3])),
    )
    assert 0.75 in {row["containment"] for row in expected}
    assert_same_rows(matches.drop("doc_key"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(matches))


def test_report_breaks_ties_by_lowest_item_id_and_handles_empty_benchmark(spark):
    docs = table(
        spark, "documents", [(1, "x a b c d e f y"), (2, "a b c d"), (2, "a b c d")]
    )
    benchmark = table(spark, "benchmark", [(9, "a b c d e"), (7, "b c d e f")])
    clean_row = (2, False, 0, None, None)
    report = contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert report == [(1, True, 2, 7, 1.0), clean_row, clean_row]
    assert (
        contamination_report(docs, benchmark.limit(0)).where("NOT contaminated").count()
        == 3
    )
