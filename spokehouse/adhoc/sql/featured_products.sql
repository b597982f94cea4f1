select * from ${price_list} where brand in ('Giant Bicycles', 'Norco Bicycles', 'Trek Bicycles')
