"""Default lexicons and regex patterns for detecting abusive language. Callers can override them."""

from __future__ import annotations

# Common abusive English terms, lowercased and grouped by category.
LEXICONS = {
    "insults": (
        "clown",
        "cretin",
        "dimwit",
        "dumbass",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
        "stupid",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "loathsome",
        "pathetic",
        "repulsive",
        "worthless",
    ),
    "dehumanising": (
        "filth",
        "lowlife",
        "scum",
        "scumbag",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": ("asshole", "bastard", "bitch", "bullshit", "fuck", "fucking", "shit"),
}

# RE2 patterns for hostile phrases and writing styles.
PATTERNS = {
    "addressing": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)\b",
    "threat": r"(?i)\b(?:kill|hurt|strangle|shoot) (?:you|yourself)\b|\b(?:go die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "disguised": r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|[1!]d[i1!][o0]t|m0r[o0]n|stup[1!]d)",
    "shouting": r"(?:[A-Z]{3,}[!?.,]* ){4}",
    "exclaiming": r"[!?]{3}",
}
