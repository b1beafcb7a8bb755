"""Token ids of whole texts, with repeated words looked up instead of encoded again."""

from __future__ import annotations

from struct import pack


class WordEncoder(dict):
    """Encode texts with a lower-casing byte-level tokenizer that never joins text across blanks.

    A text is cut at spaces and line feeds.  The dictionary holds the ids of each
    piece seen so far as little-endian unsigned 32-bit numbers; a full one starts
    afresh, so it is bounded whatever the texts hold.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.remembered = remembered
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(128, 256) if chr(c).isalpha()]
        self.as_bytes = str.maketrans({c: level.pre_tokenize_str(c)[0][0] for c in letters})

    def __missing__(self, piece: str) -> bytes:
        """Encode a new piece; a lower-case Latin word goes straight to the merges."""
        if len(piece) > 1 and piece[-1] in ".," and piece[-2].lower()[-1].isalpha():  # not so after a combining mark
            ids = self[piece[:-1]] + self[piece[-1]]
        elif piece.isalpha() and piece.islower() and (piece.isascii() or max(piece) < "\u0100"):
            merged = self.merge(piece if piece.isascii() else piece.translate(self.as_bytes))
            ids = pack(f"<{len(merged)}I", *[t.id for t in merged])
        else:
            whole = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = pack(f"<{len(whole)}I", *whole)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        if len(self) > self.remembered:
            self.clear()
            self[""] = b""
        if "<|" not in text:  # special tokens are told apart by case
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, kept over its tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
