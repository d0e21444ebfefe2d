"""Very long texts, and scripts with many letters."""

from __future__ import annotations

import os
import random

import numpy as np
import tokenizers

from meterbook.llm import language, packing, secrets


def test_a_long_run_of_white_space_is_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "a", "x\n" + "\n \t" * 200_000 + " b c", "word " * 30_000, "a  b" + " " * 60_000):
        got = packing.encode(text, os.path.join(folder, "byte_bpe_50k.tiktoken"))
        assert got.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_letters_of_every_script_count_and_marks_do_not():
    # Made-up texts: English words, and random Chinese characters.
    rnd = random.Random(1)
    chinese = ["".join(chr(rnd.randrange(0x4E00, 0x4E00 + 3000)) for _ in range(400)) for _ in range(100)]
    english = [" ".join(rnd.choices(["river", "stone", "light", "under", "again"], k=80)) for _ in range(100)]
    model = language.LanguageModel({"zh": chinese, "en": english})
    assert sum(table.nbytes for table in model.tables) < 50e6
    names, _ = model.predict([chinese[3][50:90], "stone river light", "\u3001\u3002", "12 - 34", "", None, "\uff21\uff22\uff23"])
    assert names[:6] == ["zh", "en", "und", "und", "und", "und"] and names[6] != "und"


def test_candidates_beside_many_credentials():
    """Made-up credentials; the spans equal those of a comparison with every other span."""
    rnd = random.Random(2)
    token = lambda n: "".join(rnd.choices("0123456789abcdef", k=n))
    parts = [rnd.choice(["password=", "", "id-", "AKIA"]) + token(rnd.randrange(10, 40)) + rnd.choice([" ", "\n", "/"]) for _ in range(3000)]
    text = "".join(parts)
    formats = {"hex": secrets.FormatAutomaton(token(30) for _ in range(200))}
    base = [s[:3] for s in secrets.pattern_spans(text)]
    apart = [m for m in secrets.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in base)]
    found = [s for s in secrets.find_spans(text, formats) if s[1] == "format"]
    likely = [m for m in apart if formats["hex"].score(secrets.symbols(m[0])) >= formats["hex"].floor]
    assert found == [(m.start(), "format", m.end()) for m in likely] and len(base) > 500
    assert np.all(np.diff([s[0] for s in secrets.find_spans(text, formats)]) >= 0)
