"""Made-up texts for the tests: random syllables, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept int, row string, score string"
SYLLABLES = {"aa": ["ba", "den", "ol", "ru", "mik", "so"], "bb": ["zhi", "qa", "wu", "xen", "yo", "vra"]}


def sentence(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n_words)]
    return " ".join(words).capitalize() + "."


def documents(n: int = 40, seed: int = 1) -> list[tuple]:
    """Plain rows, then copies, near copies and odd ones. The last columns clash with operators' names."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(12, 90), "aa" if k % 2 else "bb") for k in range(n)]
    texts += [texts[0], texts[0].replace(" ", " \t"), texts[1] + " tail", texts[2] + "\n" + texts[2]]
    texts += [None, "", " \n ", "one", "one two", "1234 ***", "İÉ≠ ▁ <|endoftext|> ␛1 日本語", sentence(rng, 9_000), "x" * 5_000]
    rows = [(k, text, "aa" if k % 2 else "bb", f"s{k % 3}") for k, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id here", None, None), (4, "another text under a used id", "aa", None)]
    return [(*row, 7, "own", None) for row in rows]
