import random

import numpy as np
import pandas as pd

from civicledger.llm import lines


def shingles(line):
    return {line[i:i + lines.SHINGLE] for i in range(len(line) - lines.SHINGLE + 1)}


def slow_groups(texts):
    """Components of distinct lines with similar shingle sets, by all pairs."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= lines.SIMILARITY * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def changed(line, times, seed):
    words = line.split(" ")
    for i in range(times):
        words[(seed * 31 + i * 17) % len(words)] = f"new{seed}"
    return " ".join(words)


def test_one_line_of_each_group_stays(table, sentence):
    base = [sentence(i, 10 + i * 3) for i in range(30)]
    texts = base + [changed(b, 1 + i % 3, i) for i, b in enumerate(base)] + [changed(base[9], 1, 100 + i) for i in range(60)]
    texts += ["short", "short", "short 2", base[3]]
    rows = [(i, f"{t}\n\nown {i}", "en", "a") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(table(rows)).collect()}
    groups = slow_groups(sorted(set(texts), key=texts.index))
    number = {t: g for t, g in zip(sorted(set(texts), key=texts.index), groups)}
    seen, wrong = set(), 0
    for i, t in enumerate(texts):
        stays = number[t] not in seen
        seen.add(number[t])
        assert got[i].text in (f"{t}\n\nown {i}", f"\nown {i}") and got[i].dropped == (got[i].text != f"{t}\n\nown {i}")
        wrong += (got[i].dropped == 0) != stays
    assert wrong <= 1


def test_one_changed_letter_in_a_short_line(table):
    """Lines of 50 to 80 characters in three scripts, each with a copy that differs in one."""
    alphabets = ["abcdefghijklmnopqrstuvwxyz ", "àâçéèêëîïôûùüÿœæ ñáíóú", "абвгдежзиклмнопрстуфхцчшщыэюя "]
    draws, rows = random.Random(3), []
    for i in range(93):
        line = "(" + "".join(draws.choices(alphabets[i % 3], k=48 + i // 3)) + ")"
        at = len(line) // 2
        rows += [(2 * i, line, "en", "a"), (2 * i + 1, f"{line[:at]}#{line[at + 1:]}", "en", "a")]
    got = {r.doc_id: r.dropped for r in lines.drop_repeated_lines(table(rows)).collect()}
    assert all(got[i] == 0 for i in range(0, 186, 2))
    assert sum(got[i] for i in range(1, 186, 2)) >= 90


def test_pairs_just_at_the_similarity_are_compared():
    """Random lines of 50 letters and copies with one changed: a similarity of 41 / 51."""
    draws = random.Random(4)
    ones = ["".join(draws.choices("abcdefghijklmnopqrstuvwxyz", k=50)) for _ in range(5000)]
    others = [f"{line[:25]}#{line[26:]}" for line in ones]
    found = [lines.signatures([line.encode() for line in side]) for side in (ones, others)]
    agree = (found[0][0] == found[1][0]).any(axis=1)
    differ = [sum((a ^ b) >> 4 * i & 15 > 0 for i in range(16)) for a, b in zip(found[0][1].tolist(), found[1][1].tolist())]
    assert (agree & (np.array(differ) <= lines.DIFFERENT)).mean() > 0.995
    # Of lines that have nothing to do with each other, hardly any pair has like sketches.
    unlike = [sum((a ^ b) >> 4 * i & 15 > 0 for i in range(16)) for a, b in zip(found[0][1].tolist(), found[1][1].tolist()[1:])]
    assert (np.array(unlike) <= lines.DIFFERENT).mean() < 0.001


def test_small_buckets_compare_only_pairs_that_nothing_has_joined(sentence, monkeypatch):
    base = [sentence(i, 30) for i in range(3)]
    texts = base + [f"{b} {i}" for b in base for i in range(8)]
    # All lines meet in each of four buckets.
    block = pd.DataFrame([(band, i, t.encode()) for band in range(4) for i, t in enumerate(texts)], columns=["band", "key", "line"])
    compared, similar = [], lines.similar
    monkeypatch.setattr(lines, "similar", lambda a, b: compared.append(similar(a, b)) or compared[-1])
    links = lines.linked_lines(block)
    groups = slow_groups(texts)
    assert {a: b for a, b in links.itertuples(index=False)} == {i: g for i, g in enumerate(groups) if i != g}
    assert sum(compared) == 24 and len(compared) < len(texts) * (len(texts) - 1) / 2
    monkeypatch.setattr(lines, "FEW", 1)
    assert lines.linked_lines(block).equals(links)


def test_odd_rows(odd_documents):
    got = lines.drop_repeated_lines(odd_documents)
    assert got.columns == [*odd_documents.columns, "dropped"]
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[1].text is None and rows[2].text == "" and rows[8].text == " \n\n " and rows[5].text == ""
    assert rows[7].dropped == 4950 and rows[7].text.count("\n") == 49
    assert lines.drop_repeated_lines(odd_documents.limit(0)).count() == 0
    named = odd_documents.withColumnsRenamed({"shard": "_marks", "size": "_gone"})
    assert lines.drop_repeated_lines(named).filter("_marks = 7 AND _gone = 'x'").count() == 10
