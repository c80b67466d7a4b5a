"""Generate short training examples for the PII tagger from labelled texts.

Labelled values are augmented with common formatting variants and mixed with non-PII numbers as
negative examples, so that the tagger generalizes beyond any regexes that produced the labels.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from random import Random

from daylake.llm.pii_rules import Span

# Format templates, where # is a decimal digit and ? is a hexadecimal digit.
_PII_FORMATS = {
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#" * 15,
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
    ),
}
_NON_PII_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "######",
        "##########",
        "#.#",
        "#.##.#",
        "#.##########",
        "## ## ## ## ##",
    ),
    *(
        "##.##%",
        "$#,###.##",
        "#,###,###,###",
        "(##)",
        "[#]",
        "##:##",
        "978-#-###-#####-#",
    ),
    *(
        "20##",
        "19##-20##",
        "20##-##-##",
        "20##-##-## ##:##:##",
        "##/##/20##",
        "##.##.20##",
    ),
    *(
        "?" * 16,
        f'"{"?" * 40}"',
        "report_##.txt",
        "www.example.org",
        "https://example.com/##",
    ),
    *("@handle", "at", "dot"),
)
_AT_SIGNS = ("@", " [at] ", "(at)", " @ ")
_DOTS = (".", ".", " [dot] ", "(dot)", " dot ")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "co.uk")
_WORD_END = re.compile(r"(?=[.,]?\s)|\Z")


def _fill(template: str, rng: Random) -> str:
    alphabets = {"#": string.digits, "?": string.hexdigits[:16]}
    return "".join(rng.choice(alphabets.get(char, char)) for char in template)


def _substitute_letters(text: str, rng: Random) -> str:
    """Permute the alphabet to simulate an unseen language, so unfamiliar words don't imply PII."""
    letters = string.ascii_lowercase
    return text.translate(
        str.maketrans(letters, "".join(rng.sample(letters, len(letters))))
    )


class ExampleGenerator:
    """An unbounded, reproducible source of labelled text snippets, balanced across PII kinds."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], seed: int = 0
    ):
        self._random = Random(seed)
        self._labelled = [
            (text, text_spans)
            for text, text_spans in zip(texts, spans, strict=True)
            if text
        ]
        self._by_kind = defaultdict(list)
        for text, text_spans in self._labelled:
            for span in text_spans:
                self._by_kind[span.kind].append((text, text_spans, span))
        self.kinds = sorted(self._by_kind)

    def draw(self, length: int) -> tuple[str, list[Span]]:
        """Sample a text of up to ``length`` characters and its spans, which may extend past it."""
        rng = self._random
        if rng.random() < 0.15:
            text, spans, span = self._any_span()
            return self._cut(
                text, spans, span.start - rng.randrange(length // 2), length
            )
        text, spans = rng.choice(self._labelled)
        text, spans = self._cut(
            text, spans, rng.randrange(-length // 2, len(text)), length
        )
        if spans:
            return text, spans
        if rng.random() < 0.3:
            text = _substitute_letters(text, rng)
        # The regexes merge adjacent values into one match, so train the tagger on such pairs too.
        return self._insert(
            text, [self._value() for _ in range(rng.choice((1, 1, 2)))], length
        )

    def _any_span(self) -> tuple[str, Sequence[Span], Span]:
        return self._random.choice(self._by_kind[self._random.choice(self.kinds)])

    def _value(self) -> tuple[str | None, str]:
        """Return ``(kind, value)`` for augmented PII, or ``(None, value)`` for a non-PII value."""
        if self._random.random() < 0.35:
            return None, _fill(self._random.choice(_NON_PII_FORMATS), self._random)
        text, _, (kind, start, end) = self._any_span()
        return kind, self._respell(kind, text[start:end])

    def _insert(
        self, text: str, values: list[tuple[str | None, str]], length: int
    ) -> tuple[str, list[Span]]:
        text = text[: max(length - sum(len(value) + 1 for _, value in values), 0)]
        insert_pos = self._random.choice(
            [match.start() for match in _WORD_END.finditer(text)]
        )
        prefix, spans = text[:insert_pos], []
        for kind, value in values:
            prefix += f" {value}"
            if kind:
                spans.append(Span(kind, len(prefix) - len(value), len(prefix)))
        return (prefix + text[insert_pos:])[:length], spans

    @staticmethod
    def _cut(
        text: str, spans: Sequence[Span], start: int, length: int
    ) -> tuple[str, list[Span]]:
        start = max(start, 0)
        overlapping = (
            span for span in spans if start < span.end and span.start < start + length
        )
        shifted = [
            Span(kind, span_start - start, span_end - start)
            for kind, span_start, span_end in overlapping
        ]
        return text[start : start + length], shifted

    def _word(self) -> str:
        text = self._random.choice(self._labelled)[0]
        start = self._random.randrange(len(text))
        return self._random.choice(
            re.findall(r"\w{1,12}", text[start : start + 40]) or ["mail"]
        )

    def _respell(self, kind: str, value: str) -> str:
        rng = self._random
        value = re.sub("[0-9]", lambda _: rng.choice(string.digits), value)
        if rng.random() < 0.3:
            return value
        if kind == "email":
            local_part = rng.choice("._-").join(
                self._word() for _ in range(rng.randint(1, 2))
            )
            domain = f"{self._word()}.{rng.choice(_TOP_LEVEL_DOMAINS)}"
            return (
                local_part
                + rng.choice(_AT_SIGNS)
                + domain.replace(".", rng.choice(_DOTS))
            )
        if kind == "ip":
            return rng.choice((".", "[.]")).join(
                str(rng.randrange(256)) for _ in range(4)
            )
        return (
            _fill(rng.choice(_PII_FORMATS[kind]), rng)
            if kind in _PII_FORMATS
            else value
        )
