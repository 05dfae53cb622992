-- A pass run again on its own results repeats its soft closes, warnings and activations of tickets
-- it did not close, and neither closes nor calls again.
SELECT * FROM ({triage_actions}) WHERE action IN ('soft_close', 'warn', 'activate')
