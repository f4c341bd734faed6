-- Holidays, which apply to every clinic. Their dates are hand-typed text.
SELECT date_value, public_holiday
FROM {public_holidays}
