"""What splitting texts into words keeps in memory."""

from cardrisk.llm.words import _Powers


def test_tables_are_hardly_longer_than_the_longest_block():
    powers = _Powers(3)
    up, down = powers.of(1000)
    assert 1000 <= len(up) == len(down) < 1200
    assert (up * down == 1).all()
    assert powers.of(10)[0] is up
