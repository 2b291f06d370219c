"""Reference tokenization that passes each full text directly to the tokenizer."""

from functools import cache

from tokenizers import Tokenizer

from spokeline.llm.tokens import Vocabulary


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_encode(vocabulary: Vocabulary, text: str | None) -> list[int]:
    """Return the token IDs for `text`, followed by the end-of-text token ID."""
    return [
        *_tokenizer(vocabulary.path).encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
