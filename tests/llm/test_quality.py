from collections import Counter

from barframe.llm.quality import BASE_COLUMNS, apply_quality_rules
from tests.llm.corpora import (
    as_multiset,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def compute_expected_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_statistics_match_brute_force(spark):
    repeated_passage = generate_text("half", 15)
    texts = [
        generate_text(size, size, vocab_size)
        for size in (2, 3, 49, 50, 300)
        for vocab_size in (2, 7, 5000)
    ]
    texts += [
        f"{repeated_passage} {generate_text('rest', n_filler_words)} {repeated_passage}"
        for n_filler_words in (29, 30)
    ]
    rows = edge_case_rows() + [(100 + i, text, "z") for i, text in enumerate(texts)]
    result = apply_quality_rules(table(spark, rows))
    expected = [
        (
            doc_id,
            text,
            *compute_expected_stats(text),
            not compute_expected_stats(text)[-1],
        )
        for doc_id, text, _ in rows
    ]
    assert collect_as_multiset(
        result, "doc_id", "text", *BASE_COLUMNS, "kept"
    ) == as_multiset(expected)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    notice = generate_text("notice", 70, line_words=70)
    bodies = [generate_text(seed, 100) for seed in range(9)]
    footers = ["Page 1 of 20", "page  7 of 3 ", "PAGE 12\tof 400\r", "Page 5 of 5"]
    rows = [(i, f"{bodies[i]}\n\n{footers[i]}\n{notice}", None) for i in range(4)]
    rows += [(4, f"a few words\n{notice}", None)]
    rows += [(i, f"{bodies[i]}\n{notice}", "other") for i in (5, 6, 7)]
    rows += [(i, bodies[8], "copies") for i in range(8, 20)]
    expected = [(i, f"{bodies[i]}\n", 2, True) for i in range(4)] + [
        (4, "a few words", 1, False)
    ]
    expected += [(doc_id, text, 0, True) for doc_id, text, _ in rows[5:]]
    result = apply_quality_rules(table(spark, rows))
    assert collect_as_multiset(
        result, "doc_id", "text", "n_lines_removed", "kept"
    ) == as_multiset(expected)


def test_removes_only_lines_above_max_share_on_large_host(spark):
    texts = [
        generate_text(i, 60) + "\nin five" * (i < 5) + "\nin six" * (i < 6)
        for i in range(50)
    ]
    result = apply_quality_rules(table(spark, make_document_rows(texts)), max_share=0.1)
    assert collect_as_multiset(result, "text") == as_multiset(
        [text.replace("\nin six", "")] for text in texts
    )


def test_removes_lines_with_high_document_count_regardless_of_host_size(spark):
    texts = [
        generate_text(i, 8) + "\nin ten" * (i < 10) + "\nin eleven" * (i < 11)
        for i in range(2000)
    ]
    result = apply_quality_rules(table(spark, make_document_rows(texts)))
    assert collect_as_multiset(result, "text") == as_multiset(
        [text.replace("\nin eleven", "")] for text in texts
    )
