"""A byte-pair vocabulary as a finite transducer that counts tokens, one character at a time.

Merging pairs by rank gives a text's prefixes one last token each: of the vocabulary's tokens that
end there, the one that stays whole when it is merged together with the last token before it. So it
is enough to remember, for each place where a token could still be open, how far the token has come
in the vocabulary's tree, the last token before it and the number of tokens up to it. That is a
state. Numbers are kept relative to the place reached, so states recur whatever came earlier; what
they were lowered by is emitted on the transition. States and transitions are made when they are
first needed and kept.
"""

from __future__ import annotations


class TokenTransducer:
    """Counts the tokens of word parts as a byte-pair ``model`` does (the ``model`` of a tokenizer's JSON)."""

    STATES_KEPT = 150_000

    def __init__(self, model: dict):
        unusual = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unusual):
            raise ValueError("only plain byte-pair models can be compiled")
        self.ending = model.get("end_of_word_suffix") or ""
        pairs = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.branches: list[dict[str, int]] = [{}]
        self.tokens: list[str | None] = [None]
        for first, second in self.ranks:
            self._plant(first + second)
        self.whole: dict[tuple[str, str], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self._number(((0, "", 0),))

    def symbols(self, text: str) -> list[str]:
        """The characters of a text; the last one takes the mark of a word's end with it."""
        if not self.ending or not text.endswith(self.ending):
            return list(text)
        plain = text[: -len(self.ending)]
        return [*plain[:-1], plain[-1:] + self.ending]

    def _plant(self, token: str) -> None:
        node = 0
        for symbol in self.symbols(token):
            below = self.branches[node].setdefault(symbol, len(self.branches))
            if below == len(self.branches):
                self.branches.append({})
                self.tokens.append(None)
            node = below
        self.tokens[node] = token

    def merged(self, symbols: list[str]) -> list[str]:
        """The tokens of a few symbols, by merging the pair of the least rank again and again."""
        while len(symbols) > 1:
            ranked = [(self.ranks[pair], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
            if not ranked:
                break
            k = min(ranked)[1]
            symbols = [*symbols[:k], symbols[k] + symbols[k + 1], *symbols[k + 2 :]]
        return symbols

    def _stays_whole(self, before: str, token: str) -> bool:
        known = self.whole.get((before, token))
        if known is None:
            alone = [before, token] if before else [token]
            known = self.merged([*self.symbols(before), *self.symbols(token)]) == alone
            self.whole[before, token] = known
        return known

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.moves.append({})
        return number

    def _move(self, number: int, symbol: str) -> tuple[int, int]:
        """The next state and the tokens emitted on the way there."""
        still_open, last = [], None
        for node, before, count in self.states[number]:
            below = self.branches[node].get(symbol)
            if below is None:
                continue
            still_open.append((below, before, count))
            token = self.tokens[below]
            if last is None and token and self._stays_whole(before, token):
                last, emitted = token, count + 1
        if last is None:  # the symbol is a token of its own
            last, emitted = symbol, 1
        state = [(node, before, count - emitted) for node, before, count in still_open if self.branches[node]]
        move = self._number((*state, (0, last, 0))), emitted
        self.moves[number][symbol] = move
        return move

    def count(self, part: str) -> int:
        """Tokens of one word part, written in the vocabulary's letters."""
        if len(self.states) > self.STATES_KEPT:
            self._forget()
        state = total = 0
        for symbol in self.symbols(part + self.ending) if part else ():
            move = self.moves[state].get(symbol) or self._move(state, symbol)
            state = move[0]
            total += move[1]
        return total
