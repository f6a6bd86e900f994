"""Language-agnostic numeric features that describe the structure of a text."""

import string

import numpy as np
import zstandard

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&",
    "markup": b"|<>{}[]=\\",
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)
_RATIO_FEATURES = [
    *_BYTE_CLASSES,
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
    "redundancy",
]

# Include the square root of each ratio so that a linear model can capture nonlinear effects.
FEATURES = [
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
    "log_words",
    "log_word_bytes",
]


def text_features(text: bytes) -> np.ndarray:
    """Compute the `FEATURES` vector over the full text. Empty text gives all zeros."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = np.r_[
        _BYTE_CLASS_MASKS @ byte_counts / n_bytes,
        (len(words) - len(set(words))) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        max(1 - len(zstandard.compress(text, 1)) / n_bytes, 0),
    ]
    return np.r_[ratios, np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
