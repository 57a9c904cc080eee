"""Tokenizer used by most operators. Words are runs of ASCII letters, digits and non-ASCII bytes."""

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z."""
    return text.translate(NORMALIZATION_TABLE).split()
