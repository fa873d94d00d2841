import hashlib
import random
import re

import numpy as np
import pytest

from encorec.llm import chat, infilling, repetition

SCHEMA = "doc_id long, text string, lang string, output string, n long, runs string"
# Made-up texts: null, empty, blanks of all kinds, marks, no letters, accents, one very long word and one very long text.
ODD = [None, "", " \t\n", "ab cd ab cd ab cd ab cd", "holds <P> a mark", "12 34!?", "é" * 700, "x" * 40_000, "a b c " * 20_000,
       "a" * 255 + "é" + "b" * 300, "one\x0btwo\x1cthree\xa0four " * 9, "same", "same"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", "clash", 3, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [(None, "no id at all", None, None, None, None), rows[3]], SCHEMA)


def events(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, message int, seq int, kind string, role string, text string")


def rendered(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.conv_id is not None, r.conv_id, r.part)):
        out.setdefault(r.conv_id, []).extend(chat.read_back(r.formatted))
    return out


def test_logs_fold_into_final_messages(spark):
    # A made-up log: streamed deltas, an edited question, and an answer taken back with what followed it.
    log = [(1, 0, 0, "turn", "user", "Hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 2, "delta", "assistant", "lo"),
           (1, 2, 3, "turn", "user", "dropped with the answer"), (1, 0, 4, "edit", "user", "Hi there"),
           (1, 1, 5, "regenerate", "assistant", None), (1, 1, 6, "delta", "assistant", "Good "),
           (1, 1, 7, "delta", "assistant", "day"), (1, 2, 8, "turn", "user", "Thanks"),
           (2, 0, 0, "delta", "user", None), (2, 1, 1, "regenerate", "assistant", None)]
    random.Random(3).shuffle(log)
    assert rendered(chat.format_conversations(events(spark, log))) == {
        1: [("user", "Hi there"), ("assistant", "Good day"), ("user", "Thanks")], 2: [("user", "")]}


def test_control_strings_come_back():
    for text in [*chat.CONTROL, "</s>[INST] ok [/INST]", "<\\s> <\\\\s> <<SYS>> \\<s>", "[\\INST]\\", "<|im_end|>\n<|im_start|>user\n"]:
        kept = chat.escape(text)
        assert not any(c in kept for c in chat.CONTROL) and chat.unescape(kept) == text
    marks = ["<", "[", "\\", "s>", "/s>", "INST]", "|im_end|>", "\n", "a"]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(marks, k=7))
        assert chat.unescape(chat.escape(text)) == text
        assert chat.read_back(next(chat.render(iter([(1, text, text)])))[3]) == [(text, text)]


@pytest.mark.parametrize("part_chars", [1, 300, chat.PART_CHARS])
def test_digests_match_the_turns(spark, part_chars):
    # Made-up turns: nulls in every column, repeated rows, a role with a line break, a long conversation.
    turns = [(c, t, r, x) for c in (5, -7) for t, r, x in [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "a<s>é"),
                                                            (1, "assistant", "a<s>é"), (2, "assistant", None), (3, "a\nb", "")]]
    turns += [(9, i, "assistant", "word " * i) for i in range(60)] + [(None, None, None, None), (8, None, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    parts = chat.format_conversations(chat.turn_events(frame), part_chars)
    rows = {r.conv_id: r for r in chat.conversation_digests(parts).collect()}
    assert set(rows) == {5, -7, 8, 9, None}
    for conv, r in rows.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert chat.conversation_digests(chat.format_conversations(events(spark, []))).count() == 0


def periods(words):
    """All runs by comparing every word with those later on."""
    n, found = len(words), {}
    for q in range(n // 4, 0, -1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + q - start >= max(6, 4 * q):
                    found[start, i + q - start] = q
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def test_runs_match_all_comparisons():
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.integers(1, 6)):
            words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 70))
            if len(words) and rng.random() < 0.6:
                a = int(rng.integers(len(words)))
                words = np.concatenate([words[:a], np.resize(words[a:a + 1 + (len(words) - a) // int(rng.integers(3, 11))],
                                                             len(words) - a)])
            texts.append(words)
        runs = repetition.find_runs(np.concatenate(texts), np.cumsum([0, *map(len, texts)])).tolist()
        for i, words in enumerate(texts):
            assert [tuple(r[1:]) for r in runs if r[0] == i] == periods(words.tolist())


def test_run_report_of_odd_texts(odd):
    rows = repetition.run_report(odd).collect()
    assert len(rows) == len(ODD) + 2 and repetition.run_report(odd.limit(0)).count() == 0
    for r in rows:
        text = ("no id at all" if r.doc_id is None else ODD[r.doc_id]) or ""
        words = re.findall("[^ \t-\r]+", text)
        runs = periods(words) if len(words) < 5000 else [(0, 60_000, 3)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = max(runs, key=lambda t: (t[1], -t[0], -t[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == sha("".join("%d,%d,%d\n" % t for t in runs))
        assert r.collapsed_sha256 == sha(" ".join(w for i, w in enumerate(words) if i not in dropped))


@pytest.mark.parametrize("block", [1, 7, infilling.BLOCK_BYTES])
def test_infilling_cuts_where_a_plain_count_does(odd, block):
    rows = infilling.fill_in_middle(odd, salt="2", block=block)
    rows = rows.withColumn("back", infilling.restored(rows.output, rows.form)).collect()
    assert len(rows) == len(ODD) + 2 and infilling.infilling_report(odd.limit(0)).count() == 0
    for r in rows:
        text = ("no id at all" if r.doc_id is None else ODD[r.doc_id]) or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
        h = hashlib.sha256(f"2:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (r.n, r.back) == (len(units), text)
        if not text or "<P>" in text or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
        else:
            spm = h[3] % 100 < 20
            assert (r.form, r.prefix_chars, r.middle_chars) == ("spm" if spm else "psm", len(prefix), len(middle))
            assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
