"""Small built-in English word lists that let the scorer run before a full lexicon is configured or trained."""

from __future__ import annotations

import unicodedata

# Common words and emoticons, grouped by valence.
_WORDS_BY_VALENCE = {
    3.0: "amazing awesome best brilliant delighted excellent fantastic love outstanding perfect superb wonderful <3",
    2.0: "beautiful congratulations enjoy excited fun glad good great happy nice proud thanks win :) :-) :d",
    1.0: "agree calm cool decent fair fine hope interesting like ok okay safe ;)",
    -1.0: "boring doubt dull late meh miss no slow sorry tired unsure weak :/",
    -2.0: "angry annoying bad broken disappointed fail lose poor rude sad ugly unfair wrong :( :-(",
    -3.0: "appalling awful disaster disgusting furious hate horrible pathetic terrible tragic worst",
}
# Words that modify the valence of subsequent words, grouped by kind.
_MODIFIERS = {
    "booster": "absolutely completely extremely highly incredibly really so totally truly very",
    "dampener": "almost barely hardly kinda partly slightly somewhat",
    "negator": "cannot cant didnt dont isnt neither never nor not nothing wasnt without wont",
}
_IDIOMS = {
    "over the moon": 3.0,
    "on point": 2.0,
    "fed up": -2.0,
    "rip off": -2.5,
    "waste of time": -2.5,
}
# The Unicode blocks of pictographs, emoticons and dingbats.
_EMOJI_BLOCKS = (
    range(0x2600, 0x27C0),
    range(0x1F300, 0x1F700),
    range(0x1F900, 0x1FA00),
)

LEXICON = [
    (word, valence)
    for valence, words in _WORDS_BY_VALENCE.items()
    for word in words.split()
]
RULE_WORDS = [
    *(
        (word, kind, None)
        for kind, words in _MODIFIERS.items()
        for word in words.split()
    ),
    *((idiom, "idiom", valence) for idiom, valence in _IDIOMS.items()),
]
EMOJI_NAMES = [
    (symbol, unicodedata.name(symbol).lower())
    for block in _EMOJI_BLOCKS
    for symbol in map(chr, block)
    if unicodedata.category(symbol) == "So"
]
