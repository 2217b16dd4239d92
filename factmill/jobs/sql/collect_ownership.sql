select
    trim(customer_id, ' ') as customer_id,
    product_id,
    subscription_date as date_start,
    coalesce(min(deactivation_date), date '2199-12-31') as date_expire,
    1::bigint as run_id
from product_ownership
where customer_id is not null and product_id is not null and subscription_date is not null
group by 1, 2, 3
