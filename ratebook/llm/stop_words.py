"""Stop words for several languages: the most common function words, expected in natural prose."""

_BY_LANGUAGE = {
    "en": """a about all an and are as at be been but by can for from had has have he her his i if
        in is it its not of on or our she so that the their there they this to was we were what when
        which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es
        für hat ich im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu zum""",
    "es": """al como con de del el en era es esta este fue ha la las le lo los más no o para pero
        por que se sin sobre son su sus un una y""",
    "fr": """à au aux avec ce ces cette dans de des du elle en est et il ils la le les mais ne nous
        on ou par pas plus pour que qui sa se son sont sur un une vous""",
    "pt": """a ao as com como da das de do dos e é ela ele em foi mais mas na não no o os ou para
        pela pelo por que se seu sua um uma""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
