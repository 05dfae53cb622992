with kinds as (select unnest(['auto_close', 'soft_close', 'warn', 'activate', 'call']) as action),
ledger as (select distinct run_id, seq, action from action_log),
per_run as (
  select r.run_id, k.action, count(l.seq) as n
  from (select distinct run_id from ledger) r cross join kinds k
  left join ledger l on l.run_id = r.run_id and l.action = k.action
  group by r.run_id, k.action
),
planned as (select action, count(*) as planned from ({triage_actions}) group by action),
earlier as (select action, median(n) as usual, max(n) as greatest from per_run group by action)
select action, coalesce(planned, 0) as planned, usual, greatest, coalesce(planned > 2 * greatest, false) as unusual
from kinds left join planned using (action) left join earlier using (action)
