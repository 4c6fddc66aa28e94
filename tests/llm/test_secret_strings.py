"""Strings near sensitive words, in short and in very long texts."""

import random
import re
import time

from batchwise.llm.secrets import REACH, SENSITIVE, STRING, strings_near


def plain_strings_near(text):
    """Looks for strings behind every sensitive word anew."""
    found, done = [], 0
    for word in re.finditer(f"(?i:{SENSITIVE})", text, re.ASCII):
        line_end = text.find("\n", word.end(), word.end() + REACH)
        last = line_end if line_end >= 0 else word.end() + REACH
        for m in STRING.finditer(text, max(done, word.end())):
            if m.start() > last:
                break
            done = m.end()
            found.append(m.span())
    return found


def test_strings_equal_a_plain_search():
    rng = random.Random(8)
    for _ in range(3000):  # made-up texts
        text = "".join(rng.choice(["key", "token", "=", " ", " " * 45, "\n", "aB3", "é", ":", "x" * 20, "$"]) for _ in range(rng.randrange(30)))
        assert list(strings_near(text)) == plain_strings_near(text)


def test_time_grows_with_the_text_only():
    began = time.process_time()
    for text in ("key" * 400_000, "key " * 300_000, "key=" * 300_000, "key" + " " * 1_000_000 + "key=" * 100_000):
        list(strings_near(text))
    assert time.process_time() - began < 30
