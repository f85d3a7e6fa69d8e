"""Words of a text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""

_TABLE = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TABLE).split()


def byte_level_letters() -> list[str]:
    """The letter that byte-level tokenizer files write for each byte: itself if it prints, else the next from U+0100 on."""
    prints = [33 <= b <= 126 or 161 <= b <= 172 or 174 <= b for b in range(256)]
    return [chr(b) if prints[b] else chr(0x100 + b - sum(prints[:b])) for b in range(256)]
