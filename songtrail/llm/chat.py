"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
as context, and only its reply under the loss mask.  Turns after the last reply,
or conversations without one, end in an example that trains nothing, so the
output always holds the whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
# A control string inside a text gets one more bar; so does one that has some already.
CONTROL = re.compile(r"<\|(\|*)(im_start|im_end)\|>")
ESCAPED = re.compile(r"<\|\|(\|*)(im_start|im_end)\|>")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
EXAMPLES = "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint"
DIGEST = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"<||\1\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<|\1\2|>", text)


def _role(role: str | None) -> str:
    """A role on one line; line ends in it are written as a backslash and n."""
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def expand(conversations: DataFrame) -> DataFrame:
    """Examples (conv_id, example, text, loss_start, loss_end) with the mask in code points.

    Needs conv_id, turn, role and text.  Turns go by number, then role and text
    where numbers repeat; a null text or role is empty, and rows without conv_id
    form one conversation.  The examples of a conversation follow each other in
    one partition.  Their total length grows with the square of a conversation's
    turns, as each holds its whole context; they are written one at a time.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        conv, prefix, number, tail = None, "", 0, False
        started = False

        def finish() -> None:
            if started and tail:
                rows.append((conv, number, prefix, len(prefix), len(prefix)))

        for batch in batches:
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if not started or conv_id != conv:
                    finish()
                    conv, prefix, number, tail, started = conv_id, "", 0, False, True
                prefix += START + _role(role) + MIDDLE
                begin = len(prefix)
                prefix += escape(text or "")
                end = len(prefix)
                prefix += END
                tail = role != "assistant"
                if not tail:
                    rows.append((conv, number, prefix, begin, end))
                    number += 1
                    held += len(prefix)
                if held > 8 << 20 or len(rows) >= 5000:
                    yield _examples(rows)
                    rows, held = [], 0
        finish()
        yield _examples(rows)

    rows = conversations.select("conv_id", "turn", "role", "text")
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(examples, EXAMPLES)
    )


def _examples(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "example", "text", "loss_start", "loss_end"])
    return frame.astype({"conv_id": "Int64"})


def read_back(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read from their text alone.

    Digests of all turns and of everything under the loss mask, and the length
    of the formatted text.  Takes the examples in the order ``expand`` gives.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, last, length, size, loss = None, None, 0, 0, hashlib.sha256()

        def row() -> tuple:
            turns = hashlib.sha256()
            count = 0
            for role, text in TURN.findall(last):
                turns.update(f"{_plain_role(role)}\n{unescape(text)}\n".encode(errors="surrogatepass"))
                count += 1
            return conv, count, turns.hexdigest(), size, loss.hexdigest(), length

        for batch in batches:
            rows = []
            for conv_id, text, start, end in zip(batch.conv_id, batch.text, batch.loss_start, batch.loss_end, strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if last is None or conv_id != conv:
                    if last is not None:
                        rows.append(row())
                    conv, length, size, loss = conv_id, 0, 0, hashlib.sha256()
                last = text
                length += len(text)
                trained = unescape(text[int(start) : int(end)])
                size += len(trained)
                loss.update(trained.encode(errors="surrogatepass"))
            yield _digests(rows)
        yield _digests([row()] if last is not None else [])

    return examples.mapInPandas(digest, DIGEST)


def _digests(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split()[0] for part in DIGEST.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
