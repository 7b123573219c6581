"""Labelled training examples: synthetic credentials and long harmless tokens."""

import random
import re
import string
from collections.abc import Iterator

# Published credential formats. `{set:n}` expands to n random characters, `{set:m-n}` to m to n.
CREDENTIAL_FORMATS = {
    "access": ["AKIA{base32:16}", "ASIA{base32:16}", "AKIA{base36:16}"],
    "hex": ["{hex:32}", "{hex:40}", "{hex:64}", "key-{hex:32}", "shpat_{hex:32}"],
    "prefixed": [
        "ghp_{base62:36}",
        "npm_{base62:36}",
        "hf_{base62:34}",
        "sk_live_{base62:24}",
        "sk-{base62:48}",
        "glpat-{url64:20}",
    ],
    "chat_bot": ["xoxb-{digits:11-13}-{digits:11-13}-{base62:24}"],
    "web_token": [
        "eyJ{url64:17-33}.eyJ{url64:20-60}.{url64:43}",
        "SG.{url64:22}.{url64:43}",
    ],
    "random": [
        "{base62:20-48}",
        "AIza{url64:35}",
        "{base64:40}",
        "{base64:43}=",
        "{base64:22}==",
    ],
}
HARMLESS_FORMATS = {
    "word": ["{prose:20-40}", "{upper:1}{prose:19-30}"],
    "capitals": [
        "{upper:20-40}",
        "{upper:3-9}_{upper:6-9}_{upper:6-9}",
        "{upper:9-20}.{digits:2}",
    ],
    "camel_case": [
        "{prose:3-8}{upper:1}{prose:3-9}{upper:1}{prose:3-9}{upper:1}{prose:2-9}{digits:0-2}",
        "{upper:1-4}{prose:3-9}{upper:1}{prose:1-9}{upper:1-4}{prose:3-9}{upper:1}{prose:3-9}",
    ],
    "path": [
        "{prose:2-9}{mark:1}{prose:2-9}{mark:1}{prose:2-9}{mark:1}{prose:2-9}{mark:1}{prose:2-5}",
        "{upper:0-1}{prose:3-9}{mark:1}{upper:0-1}{prose:3-9}{mark:1}{upper:0-1}{prose:3-9}",
        "{prose:3-9}{digits:0-2}.{prose:4-9}.{prose:2-3}/{prose:2-9}/{digits:1-6}",
        "{upper:0-1}{prose:4-20}{mark:1}{digits:1-4}",
        "{prose:3-9}-{digits:1-4}{mark:1}{digits:1-2}{mark:1}{digits:1-2}{mark:1}{prose:2-9}",
    ],
    "number": [
        "{digits:20-40}",
        "{digits:1-4}.{digits:16-24}",
        "{digits:4}{mark:1}{digits:2-4}{mark:1}{digits:2-4}{mark:1}{digits:4-8}",
    ],
    "uuid": ["{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"],
}

_BASE62 = string.ascii_letters + string.digits
_CHARACTERS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_uppercase + string.digits,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "url64": _BASE62 + "-_",
    "prose": string.ascii_lowercase + "aaeeeinot",
    "mark": "-_./",
}
_PLACEHOLDER = re.compile(r"\{(\w+):(\d+)(?:-(\d+))?\}")


def generate_synthetic_tokens(
    per_kind: int = 200, seed: int = 0
) -> Iterator[tuple[str, bool, str]]:
    """Yield `per_kind` random tokens of each kind as (kind, is_secret, token) tuples."""
    rng = random.Random(seed)

    def expand_placeholder(placeholder: re.Match) -> str:
        charset, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_CHARACTERS[charset], k=length))

    for kind, templates in (CREDENTIAL_FORMATS | HARMLESS_FORMATS).items():
        for _ in range(per_kind):
            yield kind, kind in CREDENTIAL_FORMATS, _PLACEHOLDER.sub(
                expand_placeholder, rng.choice(templates)
            )
