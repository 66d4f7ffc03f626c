"""Speech synthesizers that the synthesis jobs run on executors.

A synthesizer takes an utterance and returns audio bytes or raises an exception. An utterance is a
mapping of the already styled ``text`` and the request settings. Jobs accept a factory so that an
expensive engine is initialized once per task, on the executor, and is never serialized.
"""

import subprocess
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from speechlog.functions.settings import LANGUAGES

Utterance = Mapping[str, Any]
Synthesizer = Callable[[Utterance], bytes | None]
SynthesizerFactory = Callable[[], Synthesizer]


@dataclass(frozen=True)
class CommandSynthesizer:
    """A synthesizer that runs a subprocess, sending text to stdin and reading audio from stdout.

    Arguments may contain setting placeholders such as ``{rate}``. The command runs without a shell,
    and the text is never passed on the command line.
    """

    command: Sequence[str]
    timeout_seconds: float = 120.0

    def __call__(self, utterance: Utterance) -> bytes:
        result = subprocess.run(
            [argument.format_map(utterance) for argument in self.command],
            input=utterance["text"].encode(),
            capture_output=True,
            timeout=self.timeout_seconds,
            check=True,
        )
        return result.stdout


def espeak() -> Synthesizer:
    """Create an eSpeak NG synthesizer for jobs that resolve a host voice.

    eSpeak NG must be installed on the executors.
    """
    subprocess.run(["espeak-ng", "--version"], capture_output=True, check=True)
    return CommandSynthesizer(
        [
            "espeak-ng",
            "--stdin",
            "--stdout",
            "-v",
            "{voice_id}",
            "-s",
            "{rate}",
            "-a",
            "{volume}",
        ]
    )


def hosted_stand_in() -> Synthesizer:
    """Create a hosted engine stub that echoes the text and rejects unsupported languages."""

    def synthesize(utterance: Utterance) -> bytes:
        if utterance["language"] not in LANGUAGES:
            raise ValueError(f"language {utterance['language']!r} is not offered")
        return utterance["text"].encode() * 8

    return synthesize


def offline_stand_in() -> Synthesizer:
    """Create an offline engine stub that echoes the voice index, rate and text."""

    def synthesize(utterance: Utterance) -> bytes:
        return "{voice_index}|{rate}|{text}".format_map(utterance).encode() * 6

    return synthesize
