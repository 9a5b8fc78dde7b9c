"""All personal data here is made up for the tests."""

import ipaddress
import re

from shoplytics.llm.pseudonyms import _luhn_digit, permute, pseudonymise, pseudonymise_texts

KEY = b"test key"
TEXT = ("Card 4111111111111111, 4111 1111 1111 1111 or 1234567812345678; mail an.na_3@mail.example.com, "
        "call +1 (017) 555-7713 or 212-555-0188; host 10.0.255.7, v 1.2.3; id 078-05-1120; born 1980-02-29, "
        "29.02.1981, 12/31/1999; DE89 3704 0044 0532 0130 00; api_key = \"9a0b3c6a43eb78aa99cbd7049c572391\"")


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        image = [permute(i, size, KEY, "t") for i in range(size)]
        assert sorted(image) == list(range(size))
        assert [permute(i, size, KEY, "t", undo=True) for i in image] == list(range(size))


def test_values_keep_their_format_and_can_be_restored():
    new, counts = pseudonymise(TEXT, KEY)
    assert counts == {"email": 1, "secret": 1, "iban": 1, "card": 2, "ssn": 1, "date": 2, "ip": 1, "phone": 2}
    shape = lambda t: re.sub("[0-9]+", "9", re.sub("[0-9]+[.][0-9.]+", "9", re.sub("[a-f0-9]{32}", "h", t)))
    assert len(shape(new)) == len(shape(TEXT))
    for kept in ("1234567812345678", "29.02.1981", "v 1.2.3", "@mail.example.com", "+1 ("):
        assert kept in new
    for gone in ("4111111111111111", "an.na_3", "555-7713", "555-0188", "10.0.255.7", "1980-02-29", "9a0b3c6a43eb"):
        assert gone not in new
    card = re.search("Card ([0-9]{16})", new)[1]
    assert _luhn_digit(card[:-1]) == int(card[-1])
    assert re.sub(" ", "", re.search(r", ((?:[0-9]{4} ?){4}) or", new)[1]) == card
    assert pseudonymise(new, KEY, undo=True)[0] == TEXT


def test_dates_and_phones_of_other_countries():
    dates = ["25/12/1985", "3/4/1985", "12/25/1985", "1985-12-25", "5.11.1985", "03/04/1985", "1/31/2001", "31/1/2001"]
    phones = ["01 23 45 67 89", "0612345678", "06.12.34.56.78", "030 1234567", "(030) 1234567", "030/1234567", "020 7946 0958",
              "07700 900123", "044 668 18 00", "612 345 678", "612 34 56 78", "91 234 56 78", "+33 1 23 45 67 89", "+4930 1234567"]
    for kind, values in (("date", dates), ("phone", phones)):
        for value in values:
            new, counts = pseudonymise(f"on {value}, yes", KEY)
            assert counts == {kind: 1} and value not in new and len(new) == len(value) + 8, value
            assert pseudonymise(new, KEY, undo=True)[0] == f"on {value}, yes"
    for clean in ("32/13/1985", "13/13/2001", "0.25 123456", "version 3.4.19", "2024-01 12345"):
        assert pseudonymise(clean, KEY) == (clean, {})


def test_equal_values_are_linked_across_layouts():
    digits = lambda value: re.sub("[^0-9]", "", pseudonymise(value, KEY)[0])
    assert digits("+15551234567") == digits("+1 555 123 4567") == digits("+1 (555) 123-4567")
    assert digits("+33123456789") == digits("+33 1 23 45 67 89")
    assert digits("030 1234567") == digits("(030) 123-4567")
    day, month, year = pseudonymise("25/12/1985", KEY)[0].split("/")
    assert pseudonymise("1985-12-25", KEY)[0] == f"{year}-{month}-{day}"


def test_named_months_short_years_and_long_addresses():
    values = {"date": ["5 January 1985", "January 5, 1985", "21st of March 2003", "Dec. 31, 1999", "5. März 1985", "12 de mayo de 1990",
                       "29 février 2000", "05/01/85", "25/12/49", "12/31/50"],
              "ip": ["2001:db8:85a3::8a2e:370:7334", "2001:0DB8:85A3:0000:0000:8A2E:0370:7334"]}
    for kind, some in values.items():
        for value in some:
            new, counts = pseudonymise(f"on {value}.", KEY)
            assert counts == {kind: 1} and value not in new and len(new) == len(value) + 4, value
            assert pseudonymise(new, KEY, undo=True)[0] == f"on {value}."
    for clean in ("5 January 1785", "31 February 1985", "at 12:34:56", "std::abs", "fe80::1", "712 345 678 Euro", "€ 712 345 678", "1/2/3"):
        assert pseudonymise(clean, KEY) == (clean, {}), clean


def test_case_and_abbreviation_keep_links():
    a, b = (pseudonymise(x + "@mail.example", KEY)[0] for x in ("Ana.Li", "ana.li"))
    assert a.lower() == b and a != b and pseudonymise(a, KEY, undo=True)[0] == "Ana.Li@mail.example"
    short, full = (ipaddress.ip_address(pseudonymise(x, KEY)[0]) for x in ("2001:db8::8a2e:370", "2001:0db8:0:0:0:0:8a2e:0370"))
    assert short == full


def test_neighbouring_numbers():
    cards = [p + str(_luhn_digit(p)) for p in ("753678412781305", "484516811440732")]
    new, counts = pseudonymise(" ".join(cards) + "*** ", KEY)
    assert counts == {"card": 2} and not any(c in new for c in cards)


def test_rows_stay(spark):
    rows = [(1, "a@b.example.org", "x"), (1, "a@b.example.org", "x"), (2, None, None), (3, "", "y"), (4, "clean 12", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced string")
    got = sorted(pseudonymise_texts(docs, KEY).collect(), key=lambda r: r.doc_id)
    assert got[0] == got[1] and got[0].text.endswith("@b.example.org") and got[0].replaced == {"email": 1}
    assert [r.text for r in got[2:]] == [None, "", "clean 12"]
    assert pseudonymise_texts(docs, KEY, counts_column=None).columns == docs.columns
    assert pseudonymise_texts(docs.limit(0), KEY).collect() == []
