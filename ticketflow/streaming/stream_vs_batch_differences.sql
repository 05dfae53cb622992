with batch as ({triage_actions}),
stream as ({triage_stream}),
extra as (select * from stream s where not exists (select 1 from batch b where b.seq = s.seq and b.phase = s.phase))
select e.incident_id,
       (select min(seq) from batch b where b.incident_id = e.incident_id and b.action = 'auto_close') as close_seq,
       (select count(*) from batch b where b.incident_id = e.incident_id) as batch_actions,
       (select count(*) from stream s where s.incident_id = e.incident_id) as stream_actions,
       count(*) filter (action = 'soft_close') as soft_closes, count(*) filter (action = 'warn') as warnings,
       count(*) filter (action = 'activate') as activations, count(*) filter (action = 'call') as calls
from extra e group by e.incident_id
