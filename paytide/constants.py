"""Business constants of the payroll rules.

Values on which every payroll result depends are stated here
together, in natural order, so that a reader can audit them in one place.
"""

from decimal import Decimal

# Social-security (CCSS) charge applied to weekly gross pay, hard-coded by the
# payroll rules (the deduction catalogue's own rate is not used for it).
CCSS_RATE = Decimal("0.1067")
# Percentage shown on statements for the social-security line and type 1.
CCSS_PERCENT_SHOWN = Decimal("10.67")
# Deduction type id under which the social-security line is written.
CCSS_TYPE_ID = 1

# Pay factors: ordinary hours x1, overtime x1.5, holiday hours x2.
OVERTIME_FACTOR = Decimal("1.5")
HOLIDAY_FACTOR = Decimal("2")

# Ordinary-hour limit per shift name; any other name gets the default.
SHIFT_HOUR_LIMITS = {"Diurno": 8, "Vespertino": 7, "Nocturno": 6}
DEFAULT_HOUR_LIMIT = 8

# A deduction value above this threshold is a fixed amount; at or below it,
# a fraction of the rounded gross (so exactly 1.00 means 100 %).
FIXED_AMOUNT_THRESHOLD = Decimal("1.00")

# Vacation days credited per month close.
VACATION_DAYS_PER_CLOSE = Decimal("1.25")

# Processing order of operation kinds within one operation day.
KIND_RANK = {"hire": 1, "removal": 2, "attach": 3, "detach": 4, "clock": 5, "shift": 6}

# Audit event type ids as the application writes them (their catalogue names
# differ; the codes are kept as written).
EVENT_LOGIN_OK = 1
EVENT_LOGIN_FAILED = 2
EVENT_LOGOUT = 4
EVENT_HIRE = 5
EVENT_SHIFT = 7
EVENT_ATTENDANCE = 8
EVENT_REMOVAL = 10
EVENT_FILTER_QUERY = 11

# Sign-in result codes and the message shown on success.
CODE_OK = 0
CODE_UNKNOWN_USER = 50001
CODE_WRONG_PASSWORD = 50002
SUCCESS_MESSAGE = "Éxito"

# Thursday in Spark's dayofweek numbering (Sunday = 1).
THURSDAY = 5
