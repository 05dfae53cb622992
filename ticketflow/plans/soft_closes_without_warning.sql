with closing as (
  select incident_id, min(seq) as seq from ({triage_actions}) where action = 'soft_close' group by incident_id
),
warned as (select incident_id, max(logged_at) as logged from action_log where action = 'warn' group by incident_id)
select i.incident_id, c.seq, i.state_since, greatest(i.warned_at, w.logged) as last_warned_at,
       coalesce(i.responsible_contact_id, i.primary_contact_id) as contact_id
from closing c join incidents i using (incident_id) left join warned w using (incident_id)
where case when greatest(i.warned_at, w.logged) is null then true
           when i.state_since is null then false
           else greatest(i.warned_at, w.logged) < i.state_since end
