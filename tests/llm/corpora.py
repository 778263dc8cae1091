"""Small test corpora covering edge cases. All texts are synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic synthetic text in which repeated phrases are very unlikely."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne tu ra si vé do pa zü ber tion lich".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


_PASSAGE = generate_text("passage", 70)
_LONG_TEXT = generate_text("long", 30_000)

EDGE_CASE_ROWS = [
    (5, None),
    (6, ""),
    (7, " \t\n\x0b\x0c\r "),
    (8, "one"),
    (9, "ONE"),
    (-3, f"{generate_text(1, 30)} {_PASSAGE} {generate_text(2, 30)}"),
    (2**62, f"{generate_text(3, 5)}\n{_PASSAGE}"),
    (10, f"{_PASSAGE}\n\n{generate_text(4, 25)}"),
    (11, _PASSAGE),
    (12, f"  {_PASSAGE} "),
    (13, _PASSAGE.replace(" ", " \t ")),
    (14, _PASSAGE.upper()),
    (15, f"{generate_text(5, 40)} {generate_text(6, 9)} {generate_text(5, 40)}"),
    (16, "la " * 500),
    (17, "x" * 201),
    (18, "y" * 200),
    (
        19,
        "語" * 150
        + " a\x00b \x00 \u00a0 \u2003 İ ΑΣ 😀 e\u0301 it's 12,5 <|endoftext|>x\x1c\x85",
    ),
    (20, _LONG_TEXT),
    (21, _LONG_TEXT[1000:9000] + " and then " + _LONG_TEXT[50_000:50_230]),
    (22, generate_text(7, 19)),
    (23, generate_text(7, 19)),
    (24, generate_text(8, 20)),
    (25, generate_text(8, 20)),
    (26, "w" * 5000 + "1 " + generate_text(9, 19)),
    (27, "w" * 5000 + "2 " + generate_text(9, 19)),
    *(
        (
            100 + n,
            f"{generate_text(('before', n), 12)} {_PASSAGE} {generate_text(('after', n % 20), 12)}",
        )
        for n in range(30)
    ),
]
