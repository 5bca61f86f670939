"""Seeded random data generator and sample values for the edge-case tables. All values are synthetic."""

import random
from datetime import UTC, datetime

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

BLANKS = [None, "", "nan", "None", "Nonanne"]
_NEARLY_BLANK = [" ", "Finance", "nnanan", "NAN", "null"]
_NEAR_DUPLICATES = [
    "x",
    "X",
    " x\n",
    "x\N{NO-BREAK SPACE} y",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
]
_SPECIAL_CHAR_TEXTS = [
    "a\\b",
    "why?",
    '"',
    "Қазақ",
    "«Әлем» №5",
    "😀",
    "\N{HALFWIDTH WHITE CIRCLE}",
]
SHORT_TEXTS = BLANKS + _NEARLY_BLANK + _NEAR_DUPLICATES + _SPECIAL_CHAR_TEXTS
TEXTS = [*SHORT_TEXTS, "қ😀 nan" * 400]


class DataGenerator(random.Random):
    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def mostly(self, default: object, alternatives: list, n: int = 8) -> object:
        """Return a random item from `alternatives` with probability 1/`n`, otherwise `default`."""
        return self.choice(alternatives) if self.one_in(n) else default

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign each row a unique ID. IDs are non-contiguous, unordered and may be negative."""
        ids = self.sample(range(-5, 2 * len(rows)), len(rows))
        return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]
