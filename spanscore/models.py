"""Models that batch inference can call.

A *model factory* is a picklable zero-argument callable that returns a
model; a *model* maps a list of prompts to a list of responses of the same
length.  The factory is called once per Spark task, so it can load local
weights or open a client to the user's own serving endpoint.

:class:`RuleListModel` is a deterministic rule-based stand-in for a served
extraction model.  It lets the whole prompt -> infer -> clean -> score
pipeline run, and be tested, without a model server.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

Model = Callable[[Sequence[str]], list]
ModelFactory = Callable[[], Model]

_WORD = re.compile(r"[A-Za-z]+")


class RuleListModel:
    """Guesses long words containing ``ti`` and answers in a rotating format.

    The model strips the known instruction from the front of each prompt and
    reads the rest as the sentence.  Tokens are maximal runs of ASCII
    letters; guesses are the tokens of at least seven letters whose lower
    case contains ``ti``, in text order with repeats.  The number of tokens
    modulo 7 picks the answer format, so that every cleaner meets answers
    it can and cannot read:

    ======  ===============================================
    0       ``Entities: [a, b]`` (prose around the list)
    1       compact JSON array ``["a","b"]``
    2       ``[A, B]`` with upper-cased guesses
    3 - 6   ``[a, b]``
    ======  ===============================================
    """

    def __init__(self, instruction: str = ""):
        self.instruction = instruction

    def __call__(self, prompts: Sequence[str]) -> list:
        return [self.answer(p) for p in prompts]

    def answer(self, prompt: str) -> str:
        sentence = prompt[len(self.instruction):] if prompt.startswith(self.instruction) else prompt
        tokens = _WORD.findall(sentence)
        guesses = [t for t in tokens if len(t) >= 7 and "ti" in t.lower()]
        style = len(tokens) % 7
        if style == 0:
            return "Entities: [" + ", ".join(guesses) + "]"
        if style == 1:
            return json.dumps(guesses, separators=(",", ":"))
        if style == 2:
            return "[" + ", ".join(g.upper() for g in guesses) + "]"
        return "[" + ", ".join(guesses) + "]"


class RuleListModelFactory:
    """Picklable factory of :class:`RuleListModel` for a given instruction."""

    def __init__(self, instruction: str = ""):
        self.instruction = instruction

    def __call__(self) -> RuleListModel:
        return RuleListModel(self.instruction)


class FailsAtFirst:
    """Factory of a model that fails some prompts in the first passes, for dry runs of a resend loop.

    The first line of a prompt says in how many passes it fails; the rest
    goes to the model of ``factory``.
    """

    def __init__(self, factory: ModelFactory, number: int):
        self.factory, self.number = factory, number

    def __call__(self) -> Model:
        model = self.factory()

        def call(prompts: Sequence[str]) -> list:
            parts = [p.split("\n", 1) for p in prompts]
            if any(int(passes) >= self.number for passes, _ in parts):
                raise RuntimeError("the model does not answer")
            return model([text for _, text in parts])
        return call
