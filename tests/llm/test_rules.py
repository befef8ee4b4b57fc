"""Quality rules against plain counts."""

import re
from collections import Counter

from cardrisk.llm import rules
from tests.llm.conftest import documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return *n, n[0] < 10 or 100 * n[4] > 20 * n[0]


ODD = [
    None, "", " \t\n\x0b", "one", "a b c d", "a b c d e", "a b c d e a b c d e", "a " * 40, "x y " * 30,
    "a b c d e f g h i j k l m n o p a b c d e", "ä ö 🙂 ñ x #|<> $$",
    "line one\nline one \nline one\n\n \n \nline one\r\nline one\r", "word " * 5 + " ".join(map(str, range(3000))) + " 7 8 9 10 11 12",
    " ".join(str(i % 7) for i in range(30)), "the cat and the dog of " * 3 + " ".join(f"w{i}" for i in range(200)),
]


def test_counts_match_plain_ones(spark):
    got = {r.doc_id: r for r in rules.apply_rules(documents(spark, ODD)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), text


def test_each_rule_names_its_failure(spark):
    # Invented texts, each with one fault.
    prose = " ".join(f"the{i} of word{i}" for i in range(60))
    texts = {"symbols": prose.replace("word", "#| "), "exclamations": prose.replace(" ", " ! "), "word_length": " ".join(f"{i:030d} of" for i in range(60)),
             "stop_words": " ".join(f"word{i}" for i in range(120)), "repeated_lines": "\n".join([prose] + ["of this"] * 5 + ["end"]), None: prose}
    for name, r in zip(texts, rules.apply_rules(documents(spark, list(texts.values()))).orderBy("doc_id").collect()):
        assert r.failed == ([name] if name else []) and r.kept == (name is None)


def test_thresholds_are_data(spark):
    own = (rules.Rule("long", "n_words", most=12),)
    rows = rules.apply_rules(documents(spark, [" ".join(f"w{i}" for i in range(n)) for n in (9, 11, 13)]), own).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [False, True, False] and rows[2].failed == ["long"]
    assert rules.apply_rules(documents(spark, ["x"]).where("false"), ()).count() == 0


def test_no_python_and_no_shuffle(spark):
    plan = rules.apply_rules(documents(spark, ["x"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Aggregate" not in plan
