import pytest

from quadpulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from quadpulse.llm.tokenizer_files import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)
