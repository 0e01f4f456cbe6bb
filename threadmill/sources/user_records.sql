-- The typed records of the user dump.
(select *,
    {{as_integer: attributes['Id']}} as id,
    {{as_integer: attributes['Reputation']}} as reputation,
    {{as_time: attributes['CreationDate']}} as creation_date,
    attributes['DisplayName'] as display_name,
    {{as_time: attributes['LastAccessDate']}} as last_access_date,
    attributes['WebsiteUrl'] as website_url,
    attributes['Location'] as location,
    attributes['AboutMe'] as about_me,
    {{as_integer: attributes['Views']}} as views,
    {{as_integer: attributes['UpVotes']}} as up_votes,
    {{as_integer: attributes['DownVotes']}} as down_votes,
    attributes['ProfileImageUrl'] as profile_image_url,
    attributes['EmailHash'] as email_hash,
    {{as_integer: attributes['Age']}} as age
from {{classified_lines: user_dump}} where kind = 'record')
