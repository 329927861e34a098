"""Stand-in models with the interfaces the jobs expect from real ones.

Real deployments pass their own factories (a sentence-embedding model, a
language-model client). These stand-ins are deterministic so jobs and tests
can run anywhere: ``HashingEmbedder`` (in ``embedding``) for vectors, and
``TemplateGenerator`` here, which writes one sentence from the event fields
found in the prompt instead of calling a language model.
"""

from __future__ import annotations

import json

from courtside.functions.embedding import HashingEmbedder

EVENT_PREFIX = "Event data: "
CONTEXT_MARKER = "\n\nRelevant context:\n"


def _event_from_prompt(user_message: str) -> dict:
    if not user_message or not user_message.startswith(EVENT_PREFIX):
        return {}
    body = user_message[len(EVENT_PREFIX) :].split(CONTEXT_MARKER, 1)[0]
    try:
        event = json.loads(body)
    except ValueError:
        return {}
    return event if isinstance(event, dict) else {}


class TemplateGenerator:
    """Writes ``<player> serves ace number <n> at <speed> km/h in <tournament>.`` for each prompt."""

    name = "template-stand-in"

    def __call__(self, pairs):
        replies = []
        for _system, user in pairs:
            event = _event_from_prompt(user)
            player = event.get("player") or "The server"
            count = event.get("ace_count")
            speed = event.get("speed_kmh")
            parts = [f"{player} serves ace number {count}" if count is not None else f"{player} serves an ace"]
            if speed is not None:
                parts.append(f"at {speed} km/h")
            if event.get("tournament"):
                parts.append(f"in {event['tournament']}")
            replies.append(" " + " ".join(parts) + ". \n")
        return replies


def hashing_embedder() -> HashingEmbedder:
    return HashingEmbedder()


def template_generator() -> TemplateGenerator:
    return TemplateGenerator()
