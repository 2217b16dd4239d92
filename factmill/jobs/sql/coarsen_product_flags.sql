select
    trim(customer_id, ' ') as customer_id,
    date_trunc('year', subscription_date)::date as date_year,
    max(if(product_id = 'FIBRE-100', 1, 0)) as has_fibre_100,
    max(if(product_id = 'Mobile 5G', 1, 0)) as has_mobile_5g,
    max(if(product_id = 'TV+Sport', 1, 0)) as has_tv_sport,
    max(if(product_id = 'Roam (World)', 1, 0)) as has_roam__world_,
    max(if(product_id = 'Pager', 1, 0)) as has_pager,
    max(subscription_date) as subscription_date,
    max(deactivation_date) as deactivation_date
from product_ownership
where customer_id is not null and subscription_date is not null
group by 1, 2
