"""Which encoded structures count as private keys. All keys are made up for the test: only their lengths and tags are real."""

from __future__ import annotations

import base64
import re

import numpy as np
import pytest

from stocksight.llm import credentials, language


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = len(body)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + body


def noise(count: int) -> bytes:
    return b"\x11" + np.random.default_rng(count).bytes(count - 1)


ALGORITHM = der(0x30, der(6, b"\x2a\x86\x48"), der(5))
VERSION = der(2, b"\0")
PRIVATE = {
    "numbers": der(0x30, VERSION, *[der(2, noise(n)) for n in (128, 3, 128, 64, 64, 64, 64, 64)]),
    "wrapped": der(0x30, VERSION, ALGORITHM, der(4, noise(120))),
    "curve": der(0x30, der(2, b"\1"), der(4, noise(32)), der(0xA0, noise(9))),
    "encrypted": der(0x30, ALGORITHM, der(4, noise(160))),
}
OTHER = {
    "signature": der(0x30, der(2, noise(32)), der(2, noise(32))),
    "certificate": der(0x30, der(0x30, VERSION, noise(90)), ALGORITHM, der(3, noise(128))),
    "public key": der(0x30, ALGORITHM, der(3, noise(140))),
    "public numbers": der(0x30, der(2, noise(128)), der(2, b"\1\0\1")),
    "public ssh key": b"\0\0\0\x07ssh-rsa\0\0\0\x03\1\0\1\0\0\0\x40" + noise(64),
}


def pem(data: bytes, label: str, headers: str = "") -> str:
    lines = re.findall(".{1,64}", base64.b64encode(data).decode())
    return "\n".join([f"-----BEGIN {label}-----", *([headers, ""] if headers else []), *lines, f"-----END {label}-----"])


@pytest.mark.parametrize("name", PRIVATE)
def test_private_keys_are_found(name):
    key = PRIVATE[name]
    twice = base64.b64encode(pem(key, "PRIVATE KEY").encode()).decode()
    for form in (base64.b64encode(key).decode(), pem(key, "PRIVATE KEY"), twice):
        assert [s for s in credentials.find_secrets(f"a {form} b") if s[0] == "der_key"] == [("der_key", 2, 2 + len(form))]


@pytest.mark.parametrize("name", OTHER)
def test_public_structures_are_not(name):
    data = OTHER[name]
    for form in (base64.b64encode(data).decode(), pem(data, "PUBLIC KEY"), pem(data, "CERTIFICATE")):
        assert not {s[0] for s in credentials.find_secrets(f"a {form} b")} & {"der_key", "ssh_key"}


def test_encrypted_file_with_headers():
    form = pem(noise(160), "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF")
    assert ("der_key", 2, 2 + len(form)) in credentials.find_secrets(f"a {form} b")


def test_only_plain_letters_match_in_either_case():
    assert credentials.find_secrets("SeCrEt=abcdefghijkl")[0] == ("assign", 0, 19)
    assert credentials.find_secrets("ſecret=abcdefghijkl") == []


def test_digits_and_fractions_are_no_letters():
    assert not language.LETTER.search("12 ² ½ _ !")
    assert language.LETTER.search("½ é")
