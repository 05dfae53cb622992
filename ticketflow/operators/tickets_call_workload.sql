with open_calls as (
  select distinct phone_call_id from phone_calls
  where state = 'Open' and phone_call_id is not null and phone_call_id <> '00000000-0000-0000-0000-000000000000'
),
present as (
  select * from call_assignments where assigned_at <= timestamptz '2024-02-29 12:00:00+00'
  qualify row_number() over (partition by phone_call_id order by assigned_at desc, assignment_id desc) = 1
)
select agent_id, count(*) as open_calls, count(*) filter (due_at < timestamptz '2024-02-29 12:00:00+00') as overdue,
       min(due_at) filter (due_at >= timestamptz '2024-02-29 12:00:00+00') as next_due_at
from open_calls left join present using (phone_call_id)
group by agent_id
