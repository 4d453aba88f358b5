"""Small made-up star schemas written to a scratch folder for rule tests."""

from __future__ import annotations

import datetime as dt
import tempfile

D = dt.date
T = dt.datetime


def shipment(sid, po, route=None, carrier=None, ship=None, eta=None, delay=None, status=None, reason=None):
    return (sid, po, route, carrier, None, ship, eta, None, None, delay, reason, status, T(2027, 1, 1))


def order(po, vendor=None, material=None, plant=None, order_date=D(2026, 1, 1), value=100.0):
    return (po, vendor, material, plant, order_date, None, 1.0, value, value, "USD", "OPEN")
