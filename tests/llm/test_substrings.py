import random
from collections import Counter

from shelfwatch.llm.substrings import remove_repeated_strings


def brute_force(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        cover = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                cover[i : i + length] = [True] * length
        out.append(bytes(b for b, gone in zip(t, cover) if not gone))
    return out


def made_up_texts(seed):
    """Invented texts: copies, edited copies, shared passages, periodic runs, short and empty ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(12)]
    passage = " ".join(word() for _ in range(14))
    texts = [*base, base[0], base[0], "", None, "a" * 90, "ab" * 60, "short"]
    for _ in range(15):
        words = rng.choice(base).split()
        words[rng.randrange(len(words))] = "X"
        texts.append(" ".join(words))
    for text in base[:6]:
        at = rng.randint(0, len(text))
        texts.append(text[:at] + passage + text[at:])
    texts += [passage + "!", "?" + passage, passage + passage]
    return texts


def test_equals_comparing_all_windows(spark):
    for seed, length, gram in ((1, 40, 9), (2, 57, 20), (3, 33, 33)):
        texts = made_up_texts(seed)
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        found = {r.doc_id: r for r in remove_repeated_strings(rows, length=length, gram=gram).collect()}
        data = [(t or "").encode() for t in texts]
        assert len(found) == len(texts)
        for i, want in enumerate(brute_force(data, length)):
            assert bytes(found[i].kept) == want, (seed, i)
            assert found[i].n_bytes == len(data[i])
            assert sum(x.end - x.start for x in found[i].removed) == len(data[i]) - len(want)


def test_repeated_rows_null_ids_other_columns_and_no_rows(spark):
    text = "".join(random.Random(5).choices("abcdef ", k=80))
    rows = [(None, text, 1), (None, text, 1), (None, "other", 2), (7, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row long")
    found = sorted((r.doc_id or 0, bytes(r.kept)) for r in remove_repeated_strings(frame, length=40, gram=10).collect())
    assert found == [(0, b""), (0, b""), (0, b"other"), (7, b"")]
    assert remove_repeated_strings(frame.limit(0)).count() == 0
