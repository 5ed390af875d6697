"""Tokenizer path resolution, and probe texts to check that per-word tokenization is safe."""

import os

# Synthetic texts covering every kind of boundary between a word and whitespace.
PROBE_TEXTS = (
    "It's one  of the\ttests;\r\nthe end.\n\n  Then 1 234, (é) ?\n",
    " lead in, trail off \xa0 \N{IDEOGRAPHIC SPACE}x  ",
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)
