"""Load pretrained tokenizer vocabularies. Pieces are byte strings; a leading space marks the start of a word."""

import base64
from collections.abc import Iterable
from pathlib import Path

from sentencepiece import SentencePieceProcessor

WORD_START = b" "
ROOT = 0


class Trie:
    """A byte trie whose nodes are numbered from 1, in ``children`` insertion order.

    Attributes:
        children: Maps ``node << 8 | byte`` to the child node. Parents precede their children.
        ends: The terminal node of each piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.children: dict[int, int] = {}
        self.ends: list[int] = []
        for piece in pieces:
            node = ROOT
            for byte in piece:
                node = self.children.setdefault(
                    node << 8 | byte, len(self.children) + 1
                )
            self.ends.append(node)


def read_pieces(path: str) -> list[bytes]:
    """Read pieces from a ``.tiktoken`` rank file, a SentencePiece ``.model`` or a WordPiece ``.txt``."""
    file = Path(path)
    if file.suffix == ".model":
        return list(read_piece_scores(path))
    lines = [line for line in file.read_bytes().splitlines() if line]
    if file.suffix == ".tiktoken":
        return [base64.b64decode(line.split()[0]) for line in lines]
    if file.suffix == ".txt":
        return [
            line[2:] if line.startswith(b"##") else WORD_START + line for line in lines
        ]
    raise ValueError(f"{path} is no .tiktoken, .model or .txt vocabulary")


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Read pieces and their scores from a SentencePiece model, skipping control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=str(path))
    return {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
