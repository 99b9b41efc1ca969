-- Qualifying landing objects with first creation, create events, latest event and deletion state.
with events as (
    select distinct * from loan_file_events
    where starts_with(object_key, 'data/') and ends_with(object_key, '.csv')
)
select object_key,
    min(event_time) filter (where starts_with(event_name, 'ObjectCreated:')) as first_created_at,
    count(distinct event_id) filter (where starts_with(event_name, 'ObjectCreated:')) as create_events,
    max(event_time) as last_event_time,
    arg_max(event_name, (event_time, event_id)) as last_event_name,
    starts_with(arg_max(event_name, (event_time, event_id)), 'ObjectRemoved:') as is_deleted
from events group by object_key
