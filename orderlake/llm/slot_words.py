"""English word lists used to identify the parameter slots in a question."""

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Length, mass, volume, time and currency units with an "s" plural. UNIT_WORDS adds the other forms.
_UNIT_NOUNS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_WORDS = [
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    *"inch inches foot feet percent yen mm cm m km ft mi mg g kg lb lbs oz ml l mph kph".split(),
]

# Words that are capitalized because they start a sentence, not because they are proper nouns.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given he her his how i if in is it its let my of on she since so suppose that the
    their then there these they this to was we what when where which while who why with you
""".split()
