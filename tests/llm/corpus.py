"""Synthetic text for the corpus operator tests."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "ten", "sa", "vo", "ni"],
    "bb": ["sch", "ü", "ung", "ei", "ber", "ach", "zö", "heit"],
    "cc": ["жи", "ра", "но", "сть", "ко", "да", "ле", "ем"],
}


def generate_text(seed, num_words, lang="aa"):
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text, count, seed):
    """Return a near duplicate of ``text`` with ``count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text):
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


# Nulls, texts without words, a duplicate row, a duplicate id, unusual characters and a long text.
EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \n\t?! "),
    (904, "x"),
    (905, generate_text("twice", 40)),
    (905, generate_text("twice", 40)),
    (906, generate_text("one id", 30)),
    (906, generate_text("two texts", 30, "bb")),
    (None, generate_text("no id", 35)),
    (None, None),
    (-907, "😀 é İΣ 日本語 \x00 12,5 " * 9),
    (908, generate_text("long", 20_000, "cc")),
]
